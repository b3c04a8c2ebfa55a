"""Exact ranks, cumulative counts, quantiles and row positions at scale.

A window ordered over a whole column (or over one huge group) runs in a
single task.  These helpers avoid that:

* :func:`value_ranks` collapses rows to distinct values with counts, splits
  every large group into value ranges on approximate cut points, runs the
  ordered window inside each range and adds the range offsets.  Cut points
  only affect balance, so ranks stay exact, and a hot group is spread over
  many tasks.
* :func:`with_row_positions` gives each row its 1-based position in a total
  order: a range-partitioned sort (Spark samples the composite key, so ties
  in a leading column are split), a checkpoint so that partitions are fixed,
  then per-partition offsets, which are bounded by the partition count.
* :func:`exact_quantiles` needs no ranks of all rows: sketches bracket each
  quantile, and only values inside the brackets are shuffled.
"""

from __future__ import annotations

import math
from functools import reduce

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from statframe.session import ensure_checkpoint_dir, shuffle_partitions

# Groups with more distinct values than this are split into value ranges.
BUCKET_ROWS = 250_000
# Quantile sketches may be off by one rank in this many.
SKETCH_ACCURACY = 10_000
# A table of up to this many groups is small enough to go to every task.
BROADCAST_GROUPS = 100_000


def null_safe_join(left: DataFrame, right: DataFrame, keys: list[str], how: str = "inner",
                   hint: str | None = None) -> DataFrame:
    """Join on keys where null equals null; right's key columns are dropped."""
    if not keys:
        raise ValueError("null_safe_join needs keys")
    renamed = right.select(*[F.col(c).alias(f"__r_{c}") if c in keys else F.col(c)
                             for c in right.columns])
    if hint:
        renamed = renamed.hint(hint)
    cond = [F.col(f"`{k}`").eqNullSafe(F.col(f"`__r_{k}`")) for k in keys]
    out = left.join(renamed, cond, how)
    if how in ("left_semi", "left_anti", "semi", "anti", "leftsemi", "leftanti"):
        return out
    return out.drop(*[f"__r_{k}" for k in keys])


def with_group_values(rows: DataFrame, groups: DataFrame, by: list[str]) -> DataFrame:
    """Rows with their group's values from ``groups``, a checkpointed table of one row per group; null is a group.

    The groups go to the rows, which stay where they are: dealt out by group, a
    large group would fill the memory of one task.  Only a table of very many
    groups is joined by a shuffle.
    """
    if not by:
        return rows.join(F.broadcast(groups))
    few = groups.limit(BROADCAST_GROUPS + 1).count() <= BROADCAST_GROUPS
    return null_safe_join(rows, groups, by, hint="broadcast" if few else None)


def _cut_points(vc: DataFrame, value: str, by: list[str], buckets: int,
                bucket_rows: int) -> list:
    """Approximate value cut points for the groups too large for one window task."""
    sizes = vc.groupBy(*by).agg(F.count(F.lit(1)).alias("_nd")) if by else \
        vc.agg(F.count(F.lit(1)).alias("_nd"))
    big = sizes.filter(F.col("_nd") > bucket_rows)
    probs = [i / buckets for i in range(1, buckets)]
    x = F.col(value).cast("double")
    if by:
        src = null_safe_join(vc, big.select(*by), by, "left_semi")
        agg = src.groupBy(*by).agg(
            F.array_distinct(F.percentile_approx(x, probs, 20 * buckets)).alias("_cuts"))
    else:
        if big.count() == 0:
            return []
        agg = vc.agg(F.array_distinct(F.percentile_approx(x, probs, 20 * buckets)).alias("_cuts"))
    # Bounded: (number of groups above bucket_rows) x buckets doubles.
    return agg.collect()


def value_ranks(df: DataFrame, value: str, by: list[str] | tuple = (),
                weight: str | None = None, buckets: int | None = None,
                bucket_rows: int = BUCKET_ROWS, materialize: bool = True) -> DataFrame:
    """Distinct values per group with their counts and cumulative position.

    Returns ``by..., value, cnt, below, n`` where ``below`` counts the group's
    rows with a smaller value and ``n`` is the group's row count.  With
    ``weight``, each input row counts that many times (pre-aggregated input).
    Rows whose value is null are ignored; callers drop NaN first.

    The distinct-value table is checkpointed to the shared checkpoint folder
    (``materialize``), so the input is read once however many times the cut
    points, windows and offsets use it, and a lost executor does not force a
    re-read of the source.
    """
    by = list(by)
    spark = df.sparkSession
    buckets = buckets or max(16, 2 * shuffle_partitions(spark))
    cnt = F.sum(weight) if weight else F.count(F.lit(1))
    vc = (df.filter(F.col(value).isNotNull())
          .groupBy(*by, value).agg(cnt.cast("long").alias("cnt")))
    if materialize:
        ensure_checkpoint_dir(spark)
        vc = vc.checkpoint(eager=True)
    cuts = _cut_points(vc, value, by, buckets, bucket_rows)
    x = F.col(value).cast("double")
    if not cuts:
        bucketed = vc.withColumn("_b", F.lit(0))
    elif not by:
        arr = F.array(*[F.lit(float(c)) for c in cuts[0]["_cuts"]])
        bucketed = vc.withColumn("_b", F.size(F.filter(arr, lambda c: c < x)))
    else:
        schema = T.StructType([vc.schema[c] for c in by]
                              + [T.StructField("_cuts", T.ArrayType(T.DoubleType()))])
        cut_df = spark.createDataFrame([tuple(r) for r in cuts], schema)
        bucketed = (null_safe_join(vc, cut_df, by, "left")
                    .withColumn("_b", F.coalesce(F.size(F.filter("_cuts", lambda c: c < x)), F.lit(0)))
                    .drop("_cuts"))
    w_local = Window.partitionBy(*by, "_b").orderBy(value).rowsBetween(
        Window.unboundedPreceding, Window.currentRow)
    local = bucketed.withColumn("_cum", F.sum("cnt").over(w_local))
    totals = bucketed.groupBy(*by, "_b").agg(F.sum("cnt").alias("_bt"))
    w_off = Window.partitionBy(*by).orderBy("_b")
    offsets = totals.select(
        *by, "_b",
        F.coalesce(F.sum("_bt").over(w_off.rowsBetween(Window.unboundedPreceding, -1)),
                   F.lit(0)).alias("_off"),
        F.sum("_bt").over(Window.partitionBy(*by)).alias("n"))
    joined = null_safe_join(local, offsets, by + ["_b"]) if by else \
        local.join(offsets, "_b")
    return joined.select(*by, value, "cnt",
                         (F.col("_off") + F.col("_cum") - F.col("cnt")).alias("below"), "n")


def mid_rank(ranks: DataFrame) -> Column:
    """Average 1-based rank of a tied value from :func:`value_ranks` output."""
    return F.col("below") + (F.col("cnt") + F.lit(1)) / F.lit(2.0)


def quantiles_from_ranks(ranks: DataFrame, value: str, probs: list[float],
                         by: list[str] | tuple = (), names: list[str] | None = None) -> DataFrame:
    """Type-7 quantiles (linear interpolation between order statistics).

    Only the distinct values holding the needed order statistics survive the
    filter, so the final aggregate is tiny.
    """
    by = list(by)
    names = names or [f"q{i}" for i in range(len(probs))]
    parr = F.array(*[F.lit(float(p)) for p in probs])
    ex = ranks.withColumn("_pi", F.explode(F.sequence(F.lit(0), F.lit(len(probs) - 1))))
    h = (F.col("n") - 1).cast("double") * F.element_at(parr, F.col("_pi") + 1)
    ex = ex.withColumn("_h", h).withColumn("_lo", F.floor("_h"))
    ex = ex.withColumn("_hi", F.least(F.col("_lo") + 1, F.col("n") - 1))

    def covers(k: str) -> Column:
        return (F.col("below") <= F.col(k)) & (F.col(k) < F.col("below") + F.col("cnt"))

    v = F.col(value).cast("double")
    picked = ex.filter(covers("_lo") | covers("_hi")).groupBy(*by, "_pi").agg(
        F.max("n").alias("n"),
        F.max(F.when(covers("_lo"), v)).alias("_vlo"),
        F.max(F.when(covers("_hi"), v)).alias("_vhi"),
        F.max(F.col("_h") - F.col("_lo")).alias("_frac"))
    q = F.col("_vlo") + F.col("_frac") * (F.col("_vhi") - F.col("_vlo"))
    q = F.when(F.col("_frac") == 0, F.col("_vlo")).otherwise(q)
    return picked.groupBy(*by).agg(
        F.max("n").alias("n"),
        *[F.max(F.when(F.col("_pi") == i, q)).alias(nm) for i, nm in enumerate(names)])


def exact_quantiles(df: DataFrame, value: str, probs: list[float], by: list[str] | tuple = (),
                    names: list[str] | None = None, also: list[Column] | tuple = (),
                    accuracy: int = SKETCH_ACCURACY) -> DataFrame:
    """Type-7 quantiles of a non-null, non-NaN column per group, without shuffling the column.

    Returns ``by..., n``, one column per quantile, and the aggregates in
    ``also``, which may use ``value``.  A first pass sketches every group and
    brackets each quantile between two values.  A second pass counts the rows
    between brackets and keeps the distinct values inside them, a share of
    about 6/``accuracy`` for each quantile; groups of up to 4 x ``accuracy``
    rows keep all their values.  The result is exact; a sketch that strayed
    beyond three times its stated error would raise an error.
    """
    by, spark = list(by), df.sparkSession
    names = names or [f"q{i}" for i in range(len(probs))]
    ensure_checkpoint_dir(spark)
    v = F.col(value).cast("double")
    rows = df.filter(F.col(value).isNotNull())
    edges = [min(max(p + side * 3 / accuracy, 0.0), 1.0) for p in probs for side in (-1, 1)]
    groups = rows.groupBy(*by).agg(F.count(F.lit(1)).alias("n"), F.percentile_approx(v, edges, accuracy).alias("_edges"), *also)
    groups = groups.filter("n > 0").checkpoint()

    small = F.col("n") <= 4 * accuracy
    low, high = [], []
    for i in range(len(probs)):  # a bracket that reaches the end of the column is open there
        low.append(F.when(small | F.lit(edges[2 * i] == 0), -math.inf).otherwise(F.col("_edges")[2 * i]))
        high.append(F.when(small | F.lit(edges[2 * i + 1] == 1), math.inf).otherwise(F.col("_edges")[2 * i + 1]))
    brackets = groups.select(*by, F.array(*low).alias("_low"), F.array(*high).alias("_high"))
    values = with_group_values(rows.select(*by, v.alias("_v")), brackets, by)
    inside = reduce(lambda a, b: a | b, [(F.col("_v") >= F.col("_low")[i]) & (F.col("_v") <= F.col("_high")[i])
                                         for i in range(len(probs))])
    # Edges below a value, and those at it, number the stretches between edges in ascending order.
    stretch = sum(((F.col(side)[i] < F.col("_v")).cast("int") + (F.col(side)[i] <= F.col("_v")).cast("int")
                   for side in ("_low", "_high") for i in range(len(probs))), F.lit(0))
    counts = (values.select(*by, stretch.alias("_part"), F.when(inside, F.col("_v")).alias("_v"))
              .groupBy(*by, "_part", "_v").agg(F.count(F.lit(1)).alias("cnt")).checkpoint())

    before = Window.partitionBy(*by).orderBy("_part").rowsBetween(Window.unboundedPreceding, -1)
    parts = counts.groupBy(*by, "_part").agg(F.sum("cnt").alias("_rows"))
    parts = parts.select(*by, "_part", F.coalesce(F.sum("_rows").over(before), F.lit(0)).alias("_before"))
    within = Window.partitionBy(*by, "_part").orderBy("_v").rowsBetween(Window.unboundedPreceding, Window.currentRow)
    ranks = counts.withColumn("_upto", F.sum("cnt").over(within)).filter("_v IS NOT NULL")
    ranks = null_safe_join(null_safe_join(ranks, parts, [*by, "_part"]), groups.select(*by, "n"), by) if by else \
        ranks.join(parts, "_part").join(F.broadcast(groups.select("n")))
    ranks = ranks.select(*by, "_v", "cnt", (F.col("_before") + F.col("_upto") - F.col("cnt")).alias("below"), "n")
    found = quantiles_from_ranks(ranks, "_v", probs, by, names).drop("n")
    groups = groups.drop("_edges")
    out = null_safe_join(groups, found, by, "left") if by else groups.join(F.broadcast(found), how="left")
    missed = F.raise_error(F.lit("a quantile lies outside its bracket")).cast("double")
    kept = [c for c in groups.columns if c not in (*by, "n")]
    return out.select(*by, "n", *[F.when(F.col(c).isNull(), missed).otherwise(F.col(c)).alias(c) for c in names], *kept)


def with_row_positions(df: DataFrame, order: list[Column], name: str = "rank") -> DataFrame:
    """Append each row's 1-based position in a total order.

    The sort is range-partitioned (skewed leading keys are split by the later
    ones).  The sorted result is checkpointed to the shared checkpoint folder so
    that every later read sees the same partitions, then a partition's offset
    (rows in earlier partitions, one number per partition) is added to the
    row's index inside its partition.
    """
    ensure_checkpoint_dir(df.sparkSession)
    ordered = df.orderBy(*order).checkpoint(eager=True)
    counts = dict(ordered.groupBy(F.spark_partition_id()).count().collect())  # one entry per partition, not per row
    before = [0]
    for partition in range(max(counts, default=0)):
        before.append(before[-1] + counts.get(partition, 0))
    local = F.monotonically_increasing_id() - F.shiftleft(F.spark_partition_id().cast("long"), 33)
    return ordered.withColumn(
        name, (F.get(F.lit(before), F.spark_partition_id()) + local + F.lit(1)).cast("long"))
