"""Counts, profiles, summaries, moments and correlations.

Aggregates use Spark's partial (map-side) aggregation, so a hot group is
combined before the shuffle.  Quantiles are exact and come from
:mod:`statframe.operators.ranking`, never from one task holding a whole group.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from statframe.operators.prep import missing, numeric_columns
from statframe.operators.ranking import exact_quantiles, mid_rank, null_safe_join, value_ranks

SUMMARY_PROBS = [0.25, 0.5, 0.75]


def group_counts(df: DataFrame, group_col: str) -> DataFrame:
    """Row count ``n`` per group (null is a group), largest first."""
    return (df.groupBy(group_col).agg(F.count(F.lit(1)).alias("n"))
            .orderBy(F.desc("n"), F.col(group_col).asc_nulls_last()))


def top_groups(df: DataFrame, group_col: str, top_n: int | None = None,
               min_count: int | None = None) -> DataFrame:
    """Groups ranked by count (ties to the smaller key, null last), cut at top_n then min_count.

    Returns ``rank, <group_col>, n``.  The ranking runs on the per-group counts,
    which are one row per distinct key.
    """
    counts = df.groupBy(group_col).agg(F.count(F.lit(1)).alias("n"))
    order = [F.desc("n"), F.col(group_col).asc_nulls_last()]
    if top_n is not None:
        counts = counts.orderBy(*order).limit(int(top_n))
    # With top_n the ranked table has at most top_n rows; without it, one row
    # per distinct key, which the single ordered window then numbers.
    ranked = counts.withColumn("rank", F.row_number().over(Window.orderBy(*order)).cast("int"))
    if min_count is not None:
        ranked = ranked.filter(F.col("n") >= F.lit(int(min_count)))
    return ranked.select("rank", group_col, "n")


def filter_by_frequency(df: DataFrame, group_col: str, top_n: int | None = None,
                        min_count: int | None = None) -> tuple[DataFrame, DataFrame]:
    """Rows whose group survives :func:`top_groups`; also returns the kept groups.

    With neither limit every row stays.  The kept-group table is a semi-join's
    build side; with ``top_n`` its size is bounded, so it is broadcast.
    """
    if top_n is None and min_count is None:
        return df, group_counts(df, group_col)
    kept = top_groups(df, group_col, top_n, min_count)
    hint = "broadcast" if top_n is not None else None
    rows = null_safe_join(df, kept.select(group_col), [group_col], "left_semi", hint=hint)
    return rows, kept


def long_numeric(df: DataFrame, columns: list[str], extra: list[str] | tuple = (),
                 name_col: str = "column", value_col: str = "value") -> DataFrame:
    """Unpivot numeric columns to (extra..., column, value) with missing values removed."""
    stacked = df.select(*extra, F.explode(F.array(*[
        F.struct(F.lit(c).alias(name_col), F.col(c).cast("double").alias(value_col))
        for c in columns])).alias("_kv"))
    out = stacked.select(*extra, f"_kv.{name_col}", f"_kv.{value_col}")
    v = F.col(value_col)
    return out.filter(v.isNotNull() & ~F.isnan(v))


def numeric_summary(df: DataFrame, columns: list[str] | None = None,
                    by: list[str] | tuple = ()) -> DataFrame:
    """Per (by..., column): n, min, q1, median, mean, q3, max over non-missing values.

    All columns are handled in one job by unpivoting to (column, value).
    """
    by = list(by)
    columns = columns if columns is not None else numeric_columns(df)
    if not columns:
        return df.sparkSession.createDataFrame(
            [], "column string, n bigint, min double, q1 double, median double, mean double, "
                "q3 double, max double")
    long = long_numeric(df, columns, by)
    keys = by + ["column"]
    out = exact_quantiles(long, "value", SUMMARY_PROBS, keys, ["q1", "median", "q3"],
                          also=[F.min("value").alias("min"), F.avg("value").alias("mean"), F.max("value").alias("max")])
    return out.select(*keys, "n", "min", "q1", "median", "mean", "q3", "max")


def profile(df: DataFrame, variables: list[str] | None = None) -> DataFrame:
    """Per column: n_rows, n_missing and, for numeric columns, the summary values."""
    cols = [c for c in (variables or df.columns) if c in df.columns]
    counts = df.agg(F.count(F.lit(1)).alias("_n"),
                    *[F.count_if(missing(df, c)).alias(f"_m{i}") for i, c in enumerate(cols)])
    long_counts = counts.select(F.explode(F.array(*[
        F.struct(F.lit(c).alias("column"), F.lit(i).alias("_ord"), F.col("_n").alias("n_rows"),
                 F.col(f"_m{i}").alias("n_missing")) for i, c in enumerate(cols)])).alias("_s")
    ).select("_s.*")
    nums = [c for c in numeric_columns(df) if c in cols]
    summ = numeric_summary(df, nums).drop("n")
    out = long_counts.join(summ, "column", "left")
    return out.orderBy("_ord").select("column", "n_rows", "n_missing", "min", "q1", "median",
                                      "mean", "q3", "max")


def moments(df: DataFrame, col: str) -> DataFrame:
    """n, mean, skewness m3/m2^1.5 and non-excess kurtosis m4/m2^2 of finite values.

    Central moments come from one pass of power sums (partial aggregation);
    zero spread gives null skewness and kurtosis.
    """
    x = F.col(col).cast("double")
    fin = df.filter(x.isNotNull() & ~F.isnan(x) & (F.abs(x) != F.lit(float("inf"))))
    # Shift by the mean first for numerical stability (a tiny one-row aggregate).
    mean_row = fin.agg(F.avg(x).alias("m")).collect()[0]
    m = mean_row["m"]
    if m is None:
        return df.sparkSession.createDataFrame(
            [(0, None, None, None)], "n bigint, mean double, skewness double, kurtosis double")
    d = x - F.lit(m)
    agg = fin.agg(F.count(F.lit(1)).alias("n"), F.avg(d).alias("_d1"),
                  F.avg(d * d).alias("_d2"), F.avg(d * d * d).alias("_d3"),
                  F.avg(d * d * d * d).alias("_d4"))
    d1, d2, d3, d4 = (F.col(c) for c in ("_d1", "_d2", "_d3", "_d4"))
    m2 = d2 - d1 * d1
    m3 = d3 - 3 * d1 * d2 + 2 * d1 * d1 * d1
    m4 = d4 - 4 * d1 * d3 + 6 * d1 * d1 * d2 - 3 * d1 * d1 * d1 * d1
    ok = m2 > F.lit(0.0)
    return agg.select(
        "n", (F.lit(m) + d1).alias("mean"),
        F.when(ok, m3 / F.pow(m2, 1.5)).alias("skewness"),
        F.when(ok, m4 / (m2 * m2)).alias("kurtosis"))


def complete_pairs(df: DataFrame, x: str, y: str) -> DataFrame:
    xc, yc = F.col(x).cast("double"), F.col(y).cast("double")
    return df.select(xc.alias("x"), yc.alias("y")).filter(
        F.col("x").isNotNull() & ~F.isnan("x") & F.col("y").isNotNull() & ~F.isnan("y"))


def _weighted_pearson(pairs: DataFrame, x: str, y: str, w: str) -> DataFrame:
    """Pearson r of weighted points (w = multiplicity), from centred power sums."""
    s = pairs.agg(F.sum(w).alias("n"), F.sum(F.col(w) * F.col(x)).alias("sx"),
                  F.sum(F.col(w) * F.col(y)).alias("sy"))
    r = s.collect()[0]  # one row of sums
    if not r["n"]:
        return pairs.sparkSession.createDataFrame([(0, None)], "n bigint, estimate double")
    mx, my = r["sx"] / r["n"], r["sy"] / r["n"]
    dx, dy = F.col(x) - F.lit(mx), F.col(y) - F.lit(my)
    m = pairs.agg(F.sum(w).cast("long").alias("n"), F.sum(F.col(w) * dx * dy).alias("sxy"),
                  F.sum(F.col(w) * dx * dx).alias("sxx"), F.sum(F.col(w) * dy * dy).alias("syy"))
    return m.select("n", F.when((F.col("sxx") > 0) & (F.col("syy") > 0),
                                F.col("sxy") / F.sqrt(F.col("sxx") * F.col("syy"))).alias("estimate"))


def corr_pearson(df: DataFrame, x: str, y: str) -> DataFrame:
    """Pearson r on complete pairs: one row ``n, estimate``; null when either column is constant."""
    r = F.try_divide(F.covar_samp("x", "y"), F.stddev_samp("x") * F.stddev_samp("y"))
    return complete_pairs(df, x, y).agg(F.count(F.lit(1)).alias("n"), r.alias("estimate"))


def corr_spearman(df: DataFrame, x: str, y: str) -> DataFrame:
    """Pearson r of mid-ranks on complete pairs: one row ``n, estimate``.

    Rows collapse to distinct (x, y) pairs with multiplicities; each side's
    mid-ranks come from exact value ranks and are joined onto the pairs.
    """
    pairs = complete_pairs(df, x, y).groupBy("x", "y").agg(F.count(F.lit(1)).alias("w"))
    rx = _weighted_ranks(pairs, "x")
    ry = _weighted_ranks(pairs, "y")
    ranked = pairs.join(rx, "x").join(ry, "y")
    return _weighted_pearson(ranked, "rx", "ry", "w")


def _weighted_ranks(pairs: DataFrame, col: str) -> DataFrame:
    """Mid-ranks of a column whose rows carry multiplicity ``w``."""
    r = value_ranks(pairs, col, weight="w")
    return r.select(col, mid_rank(r).alias(f"r{col}"))


def approx_distinct(df: DataFrame, by: list[str], col: str, rsd: float = 0.01) -> DataFrame:
    """Exact row counts and HyperLogLog++ distinct counts per group."""
    return df.groupBy(*by).agg(F.count(F.lit(1)).alias("n_rows"),
                               F.approx_count_distinct(col, rsd).alias("n_ids"))


def approx_quantiles(df: DataFrame, col: str, probs: list[float], by: list[str],
                     relative_error: float = 0.001) -> DataFrame:
    """Greenwald-Khanna style quantile sketches per group (mergeable, one pass)."""
    accuracy = int(round(1.0 / relative_error))
    q = F.percentile_approx(F.col(col), probs, accuracy)
    return df.groupBy(*by).agg(F.count(F.lit(1)).alias("n"), q.alias("_q"))


def union_all(frames: list[DataFrame]) -> DataFrame:
    return reduce(lambda a, b: a.unionByName(b), frames)
