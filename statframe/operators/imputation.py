"""Estimates of a missing value from the known values of rows alike."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from statframe.operators.ranking import null_safe_join
from statframe.session import ensure_checkpoint_dir

# A group's own mean counts as much as its parent's estimate when it has this many known rows.
PRIOR_ROWS = 5


def estimate_by_groups(df: DataFrame, known: str, levels: list[str], prior_rows: float = PRIOR_ROWS,
                       out_col: str = "predicted") -> DataFrame:
    """Append an estimate of ``known`` for every row, from the rows where it is not null.

    ``levels`` name columns from the coarsest grouping to the finest, each within
    the one before; null is a value of its own.  A group's estimate is its known
    mean, drawn towards the estimate of the group around it as if that were
    ``prior_rows`` further rows, so groups with few or no known rows take over
    most or all of it.  Rows with equal levels get equal estimates, and exact
    sums make them the same in every run.  Without any known row they are null.

    Rows are read once into one sum per finest group; all coarser groups are
    summed from those.
    """
    ensure_checkpoint_dir(df.sparkSession)
    groups = df.groupBy(*levels).agg(F.sum(F.col(known).cast("decimal(24,9)")).alias("_sum"),
                                     F.count(known).alias("_n")).checkpoint()
    total, n = F.coalesce(F.sum("_sum").cast("double"), F.lit(0.0)), F.sum("_n")
    whole = groups.agg((total / F.nullif(n, F.lit(0))).alias("_estimate")).first()[0]
    estimates = None
    for depth in range(1, len(levels) + 1):
        level = groups.groupBy(*levels[:depth]).agg(total.alias("_total"), n.alias("_known"))
        if estimates is None:
            level = level.withColumn("_estimate", F.lit(whole).cast("double"))
        else:
            level = null_safe_join(level, estimates, levels[:depth - 1])
        own = (F.col("_total") + F.lit(float(prior_rows)) * F.col("_estimate")) / (F.col("_known") + F.lit(float(prior_rows)))
        estimates = level.select(*levels[:depth], own.alias("_estimate"))
    return null_safe_join(df, estimates.withColumnRenamed("_estimate", out_col), levels)
