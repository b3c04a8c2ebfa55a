"""Run an Arrow function over one text column while other columns ride along."""

from __future__ import annotations

from collections.abc import Callable, Iterator, Sequence

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructField, StructType, _parse_datatype_string

from statframe.llm.words import pieces


def map_text(rows: DataFrame, text_col: str, keep: Sequence[str] | None,
             function: Callable[[], Callable[[pa.Array], Sequence[pa.Array]]], outputs: str) -> DataFrame:
    """Add columns computed from ``text_col`` to the columns named in ``keep`` (None: all).

    ``function`` is called once per task and returns what turns a run of texts
    into one array for each column of ``outputs`` (a DDL string).  An output
    takes the place of a kept column of the same name.
    """
    fields = _parse_datatype_string(outputs).fields
    keep = list(rows.columns if keep is None else keep)
    packed = rows.select(F.struct(*[F.col(f"`{c}`") for c in keep]).alias("row"),
                         F.col(f"`{text_col}`").cast("string").alias("text"))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        work = function()
        for piece in pieces(batches, "text"):
            yield pa.RecordBatch.from_arrays([piece.column("row"), *work(piece.column("text"))],
                                             ["row", *(f.name for f in fields)])

    done = packed.mapInArrow(run, StructType([StructField("row", packed.schema["row"].dataType), *fields]))
    new = {f.name.lower() for f in fields}
    return done.select(*[F.col(f"row.`{c}`") for c in keep if c.lower() not in new], *[f.name for f in fields])
