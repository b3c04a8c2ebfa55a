"""Repeated numeric passes over a table: rows packed into matrices, one small sum per pass.

Iterative fits read the same numbers many times with new parameters.  The
rows are packed once into blocks of doubles, kept in executor memory or on
disk, and every pass runs one NumPy function per block; Spark adds up the
resulting vectors.  A lost executor's blocks are packed again from the source.
Blocks are dealt out evenly, because every pass waits for its slowest task and a
filtered table, or one in few files, fills its partitions unevenly.
"""

from __future__ import annotations

from collections.abc import Callable, Iterable, Iterator

import numpy as np
import pyarrow as pa
from pyspark import StorageLevel
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from statframe.session import shuffle_partitions

BLOCK_ROWS = 2048


def pack(df: DataFrame, columns: list[Column]) -> DataFrame:
    """The columns as doubles, without nulls, in persisted blocks of up to BLOCK_ROWS rows; unpersist after use."""
    width = len(columns)

    def to_blocks(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            if batch.num_rows:
                matrix = np.column_stack([batch.column(i).to_numpy(zero_copy_only=False) for i in range(width)])
                parts = [matrix[at:at + BLOCK_ROWS].tobytes() for at in range(0, len(matrix), BLOCK_ROWS)]
                yield pa.RecordBatch.from_arrays([pa.array(parts, pa.binary())], ["block"])

    numbers = df.select(*[c.cast("double").alias(f"c{i}") for i, c in enumerate(columns)])
    blocks = numbers.mapInArrow(to_blocks, "block binary").repartition(shuffle_partitions(df.sparkSession))
    return blocks.persist(StorageLevel.MEMORY_AND_DISK)


def add_up(blocks: DataFrame, width: int, measure: Callable[[np.ndarray], np.ndarray], size: int) -> np.ndarray:
    """Sum over all blocks of ``measure(rows x width matrix)``, a vector of ``size`` numbers."""

    def matrices(batch: pa.RecordBatch) -> Iterator[np.ndarray]:
        for block in batch.column(0):
            yield np.frombuffer(block.as_buffer(), dtype=float).reshape(-1, width)

    return _total(blocks, matrices, measure, size)


def add_up_rows(df: DataFrame, measure: Callable[[np.ndarray], np.ndarray], size: int) -> np.ndarray:
    """Like :func:`add_up`, over a table of doubles without nulls that is read only once and so need not be packed."""
    return _total(df, lambda batch: [as_matrix(batch)] if batch.num_rows else [], measure, size)


def as_matrix(batch: pa.RecordBatch, first: int = 0) -> np.ndarray:
    """The numeric columns from ``first`` on, one matrix row per row."""
    return np.column_stack([c.to_numpy(zero_copy_only=False) for c in batch.columns[first:]])


def _total(df: DataFrame, matrices: Callable[[pa.RecordBatch], Iterable[np.ndarray]],
           measure: Callable[[np.ndarray], np.ndarray], size: int) -> np.ndarray:
    def per_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros(size)
        for batch in batches:
            for rows in matrices(batch):
                total += measure(rows)
        yield pa.RecordBatch.from_arrays([pa.array(np.arange(size, dtype=np.int32)), pa.array(total)],
                                         ["place", "value"])

    sums = df.mapInArrow(per_partition, "place int, value double").groupBy("place").agg(F.sum("value"))
    out = np.zeros(size)
    for place, value in sums.collect():
        out[place] = value
    return out
