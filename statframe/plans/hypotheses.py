"""Scenario tests: falls against finds, classes against each other, normality, correlation."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from statframe.operators import charts, concordance, corrections, describe, inference, ordering, prep
from statframe.plans.common import prepared
from statframe.sources import tables

FALL_LEVELS = ["Fell", "Found"]


def fall_mass_t_tests(spark: SparkSession, data_dir: str) -> DataFrame:
    """Welch and Student t-tests of log mass, fell against found."""
    res = inference.two_sample_t(prepared(spark, data_dir), "mass_g_log10", "fall", FALL_LEVELS)
    return res.withColumnsRenamed({"mean_1": "mean_fell", "mean_2": "mean_found"})


def fall_mass_one_sided_t(spark: SparkSession, data_dir: str) -> DataFrame:
    """Are observed falls on average heavier, or lighter, than finds?  Each direction by itself."""
    return inference.one_sided_t(prepared(spark, data_dir), "mass_g_log10", "fall", FALL_LEVELS)


def type_mass_anova(spark: SparkSession, data_dir: str) -> DataFrame:
    """One-way ANOVA of log mass across scientific types."""
    return inference.anova_one_way(prepared(spark, data_dir), "mass_g_log10", "scientific_type")


def fall_mass_rank_sum(spark: SparkSession, data_dir: str) -> DataFrame:
    """Two-sided Wilcoxon rank-sum test of log mass, fell against found."""
    res = inference.rank_sum_test(prepared(spark, data_dir), "mass_g_log10", "fall", FALL_LEVELS)
    return res.withColumnsRenamed({"n_1": "n_fell", "n_2": "n_found"})


def falls_heavier_by_type(spark: SparkSession, data_dir: str) -> DataFrame:
    """Are observed falls heavier than finds within each scientific type?  One-sided, Holm adjusted."""
    res = inference.rank_sum_within(prepared(spark, data_dir), "mass_g_log10", "fall", FALL_LEVELS,
                                    "scientific_type", "greater")
    return res.withColumnsRenamed({"n_1": "n_fell", "n_2": "n_found"})


def fall_group_normality(spark: SparkSession, data_dir: str) -> DataFrame:
    """KS normality of standardized log mass within each fall group (a scenario step)."""
    df = prepared(spark, data_dir)
    parts = [inference.ks_normality(df.filter(F.col("fall") == lv), "mass_g_log10")
             .withColumn("fall", F.lit(lv)) for lv in FALL_LEVELS]
    return describe.union_all(parts).select("fall", "method", "n", "statistic", "p_value")


def fall_group_boxes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Box statistics of log mass per fall group (a scenario step)."""
    boxes, _ = charts.boxplot_stats(prepared(spark, data_dir), "mass_g_log10", ["fall"], "id")
    return boxes


def fall_group_map_points(spark: SparkSession, data_dir: str) -> DataFrame:
    """Mercator points coloured by fall group (a scenario step)."""
    return charts.geo_points(prepared(spark, data_dir), "reclong", "reclat", "fall", "id")


def frequent_classes(df: DataFrame, min_count: int = 100) -> DataFrame:
    """Rows whose class (as written, null a class) has at least ``min_count`` rows."""
    rows, _ = describe.filter_by_frequency(df, "recclass", None, min_count)
    return rows


def class_mass_pairwise(spark: SparkSession, data_dir: str, min_count: int = 100,
                        p_adjust: str = "holm") -> DataFrame:
    """Pairwise two-sided rank-sum tests of log mass between classes with enough rows, adjusted."""
    df = frequent_classes(prepared(spark, data_dir), min_count)
    return inference.pairwise_rank_sum(df, "mass_g_log10", "recclass", p_adjust)


def class_mass_kruskal(spark: SparkSession, data_dir: str, min_count: int = 100) -> DataFrame:
    """Kruskal-Wallis test: does log mass differ among the frequent classes at all?"""
    df = prepared(spark, data_dir).filter(~F.isnan("mass_g_log10"))
    return inference.kruskal_wallis(frequent_classes(df, min_count), "mass_g_log10", "recclass")


def class_mass_boxes(spark: SparkSession, data_dir: str, min_count: int = 100) -> DataFrame:
    """Box statistics of log mass per frequent class (a scenario step)."""
    boxes, _ = charts.boxplot_stats(frequent_classes(prepared(spark, data_dir), min_count),
                                    "mass_g_log10", ["recclass"], "id")
    return boxes


def large_class_densities(spark: SparkSession, data_dir: str) -> DataFrame:
    """Density curves of log mass for the 8 largest classes with at least 1000 rows."""
    rows, _ = describe.filter_by_frequency(prepared(spark, data_dir), "recclass", 8, 1000)
    return charts.kde(rows, "mass_g_log10", ["recclass"])


def pairwise_significance_cells(spark: SparkSession, data_dir: str) -> DataFrame:
    """Heat-map cells of the adjusted class-pair p-values with a p < 0.05 flag."""
    pairs = class_mass_pairwise(spark, data_dir)
    return pairs.filter(F.col("p_value").isNotNull()).select(
        "group1", "group2", "p_value", (F.col("p_value") < 0.05).alias("significant"))


def adjust_pairwise_p_values(spark: SparkSession, data_dir: str, min_count: int = 100) -> DataFrame:
    """The class-pair rank-sum p-values under every supported multiple-testing correction."""
    df = frequent_classes(prepared(spark, data_dir), min_count)
    base = (inference.rank_sum_pairs(df, "mass_g_log10", "recclass")
            .select("group1", "group2", F.col("p_value").alias("p_raw")).checkpoint())  # read once per method
    adjusted = corrections.with_adjusted(base, "p_raw", {m: m for m in corrections.METHODS})
    return (adjusted.unpivot(["group1", "group2", "p_raw"], list(corrections.METHODS), "method", "p_adjusted")
            .select("group1", "group2", "method", "p_raw", "p_adjusted"))


def class_mass_pairwise_t(spark: SparkSession, data_dir: str, min_count: int = 100,
                          p_adjust: str = "holm") -> DataFrame:
    """Pairwise t-tests of log mass between frequent classes, SD pooled over all of them."""
    df = frequent_classes(prepared(spark, data_dir), min_count)
    return inference.pairwise_t(df, "mass_g_log10", "recclass", p_adjust)


def log_mass_ks_normality(spark: SparkSession, data_dir: str) -> DataFrame:
    """KS test of standardized finite log10 mass of every submission against N(0, 1)."""
    l = tables.landings(spark, data_dir)
    x = l.select(prep.transform_column(F.col("mass_g"), "log10").alias("mass_g_log10"))
    return inference.ks_normality(x, "mass_g_log10")


def type_shapiro_wilk(spark: SparkSession, data_dir: str) -> DataFrame:
    """Shapiro-Wilk normality of log mass within each scientific type of 3 to 5000 values."""
    return inference.shapiro_wilk(prepared(spark, data_dir), "mass_g_log10", ["scientific_type"])


def log_mass_shapiro_wilk(spark: SparkSession, data_dir: str, n: int = 5000, seed: int = 42) -> DataFrame:
    """Shapiro-Wilk of finite log10 mass of the whole catalogue on a seeded 5000-row sample.

    Also reports the sample's skewness and kurtosis, the number of finite
    values and whether a sample was taken.
    """
    l = tables.landings(spark, data_dir)
    x = prep.filter_finite(
        l.select("id", "submitted_at", prep.transform_column(F.col("mass_g"), "log10").alias("mass_g_log10")),
        "mass_g_log10")
    sample = ordering.sample_rows(x, n, seed)
    res = inference.shapiro_wilk(sample, "mass_g_log10")
    total = x.agg(F.count(F.lit(1)).alias("n_finite"))
    return res.join(F.broadcast(total)).withColumn("sampled", F.col("n_finite") > F.lit(n))


def _correlations(df: DataFrame, x: str, y: str) -> DataFrame:
    parts = [describe.corr_pearson(df, x, y).withColumn("method", F.lit("pearson")),
             describe.corr_spearman(df, x, y).withColumn("method", F.lit("spearman")),
             concordance.kendall_tau_b(df, x, y).withColumn("method", F.lit("kendall"))]
    return describe.union_all(parts).select("method", "n", "estimate")


def mass_year_correlation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Pearson, Spearman and Kendall tau-b correlation of year and log mass."""
    return _correlations(prepared(spark, data_dir), "year", "mass_g_log10")


def latitude_mass_correlation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Pearson, Spearman and Kendall tau-b correlation of latitude and log mass.

    Both columns are continuous, so Kendall's tau-b runs on the full grid of
    distinct (latitude, log mass) points rather than on a few year levels.
    """
    return _correlations(prepared(spark, data_dir), "reclat", "mass_g_log10")

