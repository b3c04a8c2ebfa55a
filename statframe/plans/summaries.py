"""Profiles, summaries, orderings and trends of the catalogue."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from statframe.operators import describe, ordering, prep
from statframe.operators.ranking import exact_quantiles
from statframe.plans.catalogue import PREPARED_SQL
from statframe.plans.common import log, prepared, write_and_read
from statframe.session import output_path
from statframe.sources import tables

NUMERIC_PROFILE_SQL = """SELECT '{c}' AS column, (SELECT count(*) FROM {t})::BIGINT AS n_rows,
  (SELECT count(*) FROM {t} WHERE {c} IS NULL {nan})::BIGINT AS n_missing,
  min({c})::DOUBLE AS min, quantile_cont({c}, 0.25)::DOUBLE AS q1, quantile_cont({c}, 0.5)::DOUBLE AS median,
  avg({c})::DOUBLE AS mean, quantile_cont({c}, 0.75)::DOUBLE AS q3, max({c})::DOUBLE AS max
FROM {t} WHERE {c} IS NOT NULL {nan}"""
TEXT_PROFILE_SQL = """SELECT '{c}' AS column, count(*)::BIGINT AS n_rows, count(*) FILTER (WHERE {c} IS NULL)::BIGINT AS n_missing,
  NULL::DOUBLE AS min, NULL::DOUBLE AS q1, NULL::DOUBLE AS median, NULL::DOUBLE AS mean, NULL::DOUBLE AS q3, NULL::DOUBLE AS max
FROM {t}"""


def _profile_sql(table: str, numeric: list[str], floating: list[str], columns: list[str]) -> str:
    parts = []
    for c in columns:
        if c in numeric:
            nan = f"OR isnan({c})" if c in floating else ""
            nan_keep = f"AND NOT isnan({c})" if c in floating else ""
            parts.append(NUMERIC_PROFILE_SQL.format(c=c, t=table, nan=nan).replace(
                f"WHERE {c} IS NOT NULL {nan}", f"WHERE {c} IS NOT NULL {nan_keep}"))
        else:
            parts.append(TEXT_PROFILE_SQL.format(c=c, t=table))
    return "\nUNION ALL\n".join(parts)


CATALOGUE_PROFILE_SQL = _profile_sql(
    "landings", ["id", "mass_g", "year", "reclat", "reclong"], ["mass_g", "reclat", "reclong"],
    ["name", "id", "nametype", "recclass", "mass_g", "fall", "year", "reclat", "reclong",
     "geo_location", "submitted_at"])


def catalogue_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per column of the raw catalogue: rows, missing values and numeric summary."""
    return describe.profile(tables.landings(spark, data_dir))


CATALOGUE_EDA_REPORT_SQL = PREPARED_SQL + _profile_sql(
    "prepared", ["mass_g", "year", "reclat"], ["mass_g", "reclat"], ["mass_g", "year", "fall", "reclat"])

EDA_VARIABLES = ["mass_g", "year", "fall", "reclat"]


def catalogue_eda_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Shape, missing counts and numeric summaries of selected cleaned columns."""
    df = prep.select_columns(prepared(spark, data_dir), EDA_VARIABLES)
    return describe.profile(df, EDA_VARIABLES)


SUMMARY_COLUMNS = ["id", "mass_g", "year", "reclat", "reclong", "mass_g_log10"]

NUMERIC_SUMMARY_BY_FALL_SQL = PREPARED_SQL + "\nUNION ALL\n".join(
    f"""SELECT fall, '{c}' AS column, count({c})::BIGINT AS n, min({c})::DOUBLE AS min,
  quantile_cont({c}, 0.25)::DOUBLE AS q1, quantile_cont({c}, 0.5)::DOUBLE AS median, avg({c})::DOUBLE AS mean,
  quantile_cont({c}, 0.75)::DOUBLE AS q3, max({c})::DOUBLE AS max FROM prepared GROUP BY fall"""
    for c in SUMMARY_COLUMNS)


def numeric_summary_by_fall(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count, extremes, mean and type-7 quartiles of each numeric column per fall group."""
    return describe.numeric_summary(prepared(spark, data_dir), SUMMARY_COLUMNS, by=["fall"])


FINDS_BY_DECADE_SQL = PREPARED_SQL + """SELECT (floor(year / 10) * 10)::INTEGER AS decade, fall, count(*)::BIGINT AS n,
  quantile_cont(mass_g_log10, 0.5)::DOUBLE AS median_mass_g_log10 FROM prepared GROUP BY 1, 2"""


def finds_by_decade(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rows and median log mass per decade and fall group."""
    df = prepared(spark, data_dir).withColumn(
        "decade", (F.floor(F.col("year") / 10) * 10).cast("int"))
    q = exact_quantiles(df, "mass_g_log10", [0.5], ["decade", "fall"], ["median_mass_g_log10"])
    return q.select("decade", "fall", "n", "median_mass_g_log10")


LOG_MASS_MOMENTS_SQL = """WITH x AS (SELECT log10(mass_g) AS v FROM landings WHERE mass_g > 0 AND NOT isnan(mass_g) AND NOT isinf(mass_g)),
m AS (SELECT count(*) AS n, avg(v) AS mu FROM x),
c AS (SELECT avg(power(v - mu, 2)) AS m2, avg(power(v - mu, 3)) AS m3, avg(power(v - mu, 4)) AS m4 FROM x, m)
SELECT n::BIGINT AS n, mu AS mean, CASE WHEN m2 > 0 THEN m3 / power(m2, 1.5) END AS skewness,
  CASE WHEN m2 > 0 THEN m4 / (m2 * m2) END AS kurtosis FROM m, c"""


def log_mass_moments(spark: SparkSession, data_dir: str) -> DataFrame:
    """n, mean, skewness and kurtosis of finite log10 mass over every submission."""
    l = tables.landings(spark, data_dir)
    return describe.moments(l.select(prep.transform_column(F.col("mass_g"), "log10").alias("x")), "x")


def class_mass_quantiles_approx(spark: SparkSession, data_dir: str,
                                relative_error: float = 0.001) -> DataFrame:
    """Quartiles of log mass per scientific type from mergeable sketches (rank error 0.1%)."""
    df = prepared(spark, data_dir)
    q = describe.approx_quantiles(df, "mass_g_log10", [0.25, 0.5, 0.75], ["scientific_type"],
                                  relative_error)
    return q.select("scientific_type", "n", F.col("_q")[0].alias("q1"),
                    F.col("_q")[1].alias("median"), F.col("_q")[2].alias("q3"))


ANNUAL_MASS_TREND_SQL = PREPARED_SQL + """, y AS (SELECT year, count(*)::BIGINT AS n, avg(mass_g_log10) AS mean_mass_g_log10 FROM prepared GROUP BY year)
SELECT year, n, mean_mass_g_log10,
  CASE WHEN count(*) OVER w = 5 THEN avg(mean_mass_g_log10) OVER w END AS ma5
FROM y WINDOW w AS (ORDER BY year ROWS BETWEEN 2 PRECEDING AND 2 FOLLOWING)"""


def annual_mass_trend(spark: SparkSession, data_dir: str, window: int = 5) -> DataFrame:
    """Yearly count and mean log mass with a centred moving average over year rows.

    The moving average runs on the yearly aggregate: the cleaned years lie in
    1800-2100, so that table has at most 301 rows and one ordered window is fine.
    """
    yearly = prepared(spark, data_dir).groupBy("year").agg(
        F.count(F.lit(1)).alias("n"), F.avg("mass_g_log10").alias("mean_mass_g_log10"))
    behind, ahead = (window - 1) // 2, window // 2
    w = Window.orderBy("year").rowsBetween(-behind, ahead)
    ma = F.when(F.count(F.lit(1)).over(w) == window, F.avg("mean_mass_g_log10").over(w))
    return yearly.select("year", "n", "mean_mass_g_log10", ma.alias(f"ma{window}"))


MASS_MOVING_AVERAGE_SQL = PREPARED_SQL + """SELECT *, CASE WHEN count(*) OVER w = 5 AND count(mass_g_log10) OVER w = 5
  THEN avg(mass_g_log10) OVER w END AS mass_g_log10_ma5
FROM prepared WINDOW w AS (ORDER BY year ASC NULLS LAST, id ASC NULLS LAST, submitted_at ASC NULLS LAST,
  name ASC NULLS LAST, nametype ASC NULLS LAST, recclass ASC NULLS LAST, mass_g ASC NULLS LAST, fall ASC NULLS LAST,
  reclat ASC NULLS LAST, reclong ASC NULLS LAST, geo_location ASC NULLS LAST, scientific_type ASC NULLS LAST,
  mass_g_log10 ASC NULLS LAST ROWS BETWEEN 2 PRECEDING AND 2 FOLLOWING)"""


def mass_moving_average(spark: SparkSession, data_dir: str, window: int = 5,
                        output: str | None = None) -> DataFrame:
    """Centred moving average of log mass over rows in year order, written as a table."""
    df = prepared(spark, data_dir)
    order = ordering.total_order(df, ["year", "id", "submitted_at"])
    out = ordering.moving_average(df, order, "mass_g_log10", window)
    return write_and_read(out, output or output_path(spark, "mass_moving_average"))


_ORDER_REST = """name ASC NULLS LAST, nametype ASC NULLS LAST, recclass ASC NULLS LAST, mass_g ASC NULLS LAST,
  fall ASC NULLS LAST, reclat ASC NULLS LAST, reclong ASC NULLS LAST, geo_location ASC NULLS LAST"""

SORT_BY_YEAR_SQL = f"""SELECT row_number() OVER (ORDER BY year ASC NULLS LAST, id ASC NULLS LAST, submitted_at ASC NULLS LAST,
  {_ORDER_REST})::BIGINT AS rank, * FROM landings"""


def sort_by_year(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every submission with its position in ascending year order (missing years last)."""
    return ordering.sort_by(tables.landings(spark, data_dir), ["year", "id", "submitted_at"])


PREVIEW_ROWS_SQL = f"""SELECT row_number() OVER (ORDER BY id ASC NULLS LAST, submitted_at ASC NULLS LAST, {_ORDER_REST},
  year ASC NULLS LAST)::BIGINT AS rank, * FROM landings
ORDER BY rank LIMIT 100"""


def preview_rows(spark: SparkSession, data_dir: str, n: int = 100) -> DataFrame:
    """The first n submissions by id and submission time, numbered from 1."""
    return ordering.preview(tables.landings(spark, data_dir), ["id", "submitted_at"], n)


def sample_catalogue_rows(spark: SparkSession, data_dir: str, n: int = 5000, seed: int = 42) -> DataFrame:
    """A seeded, layout-independent sample of n submissions without replacement."""
    return ordering.sample_rows(tables.landings(spark, data_dir), n, seed)
