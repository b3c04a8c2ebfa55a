"""Headered CSV folders: the catalogue's interchange format.

Missing values are written as NA; quotes inside fields are doubled (RFC 4180);
spaces are kept as they are, so text round-trips exactly.  Timestamps keep
microseconds.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

_COMMON = {"header": "true", "quote": '"', "escape": '"', "nullValue": "NA",
           "timestampFormat": "yyyy-MM-dd'T'HH:mm:ss.SSSSSSXXX",
           "timestampNTZFormat": "yyyy-MM-dd'T'HH:mm:ss.SSSSSS"}


def write_csv(df: DataFrame, path: str) -> None:
    """Write a headered CSV folder, replacing any earlier output."""
    (df.write.mode("overwrite").options(**_COMMON)
     .option("ignoreLeadingWhiteSpace", "false").option("ignoreTrailingWhiteSpace", "false")
     .option("quoteAll", "false").csv(path))


def read_csv(spark: SparkSession, path: str, schema: T.StructType | None = None,
             trim: bool = False, multi_line: bool = True) -> DataFrame:
    """Read a headered CSV folder with NA as missing.

    With a schema the values are parsed to its types; without one, types are
    inferred (an extra pass).  ``multi_line`` allows quoted line breaks; it
    keeps each file in one split, so turn it off for very large single files
    known to have no embedded line breaks.
    """
    reader = (spark.read.options(**_COMMON)
              .option("ignoreLeadingWhiteSpace", str(trim).lower())
              .option("ignoreTrailingWhiteSpace", str(trim).lower())
              .option("multiLine", str(multi_line).lower())
              .option("mode", "FAILFAST"))
    reader = reader.schema(schema) if schema is not None else reader.option("inferSchema", "true")
    return reader.csv(path)
