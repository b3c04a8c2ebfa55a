"""Sorts, previews, samples and row-order windows."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from statframe.operators.ranking import with_row_positions


def total_order(df: DataFrame, first: list[str]) -> list[Column]:
    """Ascending, nulls last, on ``first`` then every remaining column in table order."""
    rest = [c for c in df.columns if c not in first]
    return [F.col(c).asc_nulls_last() for c in first + rest]


def sort_by(df: DataFrame, first: list[str], rank_col: str = "rank") -> DataFrame:
    """Every row with its 1-based position in the total order (stable, nulls last)."""
    ranked = with_row_positions(df, total_order(df, first), rank_col)
    return ranked.select(rank_col, *df.columns)


def preview(df: DataFrame, first: list[str], n: int = 100, rank_col: str = "rank") -> DataFrame:
    """The first ``n`` rows in a total order, numbered 1..n.

    Planned as a distributed top-k (each task keeps its best n), so no full sort.
    """
    order = total_order(df, first)
    top = df.orderBy(*order).limit(n)
    return top.select(F.row_number().over(Window.orderBy(*order)).cast("long").alias(rank_col),
                      *df.columns)


def sample_rows(df: DataFrame, n: int = 5000, seed: int = 42) -> DataFrame:
    """A reproducible sample of min(n, rows) rows without replacement.

    Each row gets a seeded 64-bit hash of its content; the n smallest (hash,
    content) win.  That is a distributed top-k that depends on neither the
    partitioning nor the run; exact repeats are distinct rows and can both win.
    """
    key = F.xxhash64(F.lit(seed), *[F.col(c) for c in df.columns])
    ordered = df.withColumn("_h", key).orderBy("_h", *[F.col(c).asc_nulls_last() for c in df.columns])
    return ordered.limit(n).drop("_h")


def moving_average(df: DataFrame, order: list[Column], value: str, window: int = 5,
                   out_col: str | None = None, block_rows: int = 1_000_000) -> DataFrame:
    """Centred mean over ``window`` rows in a total order.

    For even windows the extra row is ahead.  Null where the window runs past
    either end or holds a null.  Rows get global positions, are cut into
    blocks of ``block_rows``, and each block borrows its neighbours' edge rows,
    so the ordered window runs per block instead of in a single task.
    """
    out_col = out_col or f"{value}_ma{window}"
    behind, ahead = (window - 1) // 2, window // 2
    pos = with_row_positions(df, order, "_pos").withColumn("_pos", F.col("_pos") - 1)
    blk = F.floor(F.col("_pos") / F.lit(block_rows)).cast("long")
    off = F.col("_pos") - blk * F.lit(block_rows)
    targets = F.sequence(blk - (off < ahead).cast("long"), blk + (off >= block_rows - behind).cast("long"))
    copies = pos.withColumn("_home", blk).withColumn("_blk", F.explode(targets)).filter(F.col("_blk") >= 0)
    w = Window.partitionBy("_blk").orderBy("_pos").rowsBetween(-behind, ahead)
    v = F.col(value)
    avg = F.when((F.count(F.lit(1)).over(w) == window) & (F.count(v).over(w) == window),
                 F.avg(v).over(w))
    # A frame that lost rows at a block edge only happens at the table's ends.
    out = copies.withColumn(out_col, avg).filter(F.col("_blk") == F.col("_home"))
    return out.select(*df.columns, out_col)
