"""Catalogue preparation jobs: cleaning, filters, selections, counts and versions."""

from __future__ import annotations

from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql import functions as F

from statframe.functions.names import changed_names
from statframe.functions.rules import label_by_rules, rules_from_table
from statframe.operators import describe, prep
from statframe.operators.ranking import with_group_values
from statframe.plans.common import CATALOGUE_CLEANING, cleaned, log, prepared, with_log_mass, write_and_read
from statframe.session import ensure_checkpoint_dir, output_path
from statframe.sources import csv, tables
from statframe.sources.tables import LANDINGS_COLUMNS

# Rule labels in SQL, for reference queries over the same tables.
CLASSIFIED_SQL = """
classified AS (
  SELECT l.*,
    CASE WHEN l.recclass IS NULL THEN 'Unknown'
         ELSE coalesce((
           SELECT r.scientific_type FROM class_rules r
           WHERE list_bool_or(list_transform(r.patterns, lambda p: regexp_matches(upper(l.recclass), p)))
             AND NOT coalesce(list_bool_or(list_transform(r.excludes, lambda e: regexp_matches(upper(l.recclass), e))), false)
           ORDER BY r.rule_order LIMIT 1), 'Stony (Other/Ungrouped)') END AS scientific_type
  FROM landings l)"""

PREPARED_SQL = "WITH " + CLASSIFIED_SQL + """,
prepared AS (
  SELECT *, log10(mass_g) AS mass_g_log10 FROM classified
  WHERE reclat IS NOT NULL AND NOT isnan(reclat) AND reclong IS NOT NULL AND NOT isnan(reclong)
    AND mass_g IS NOT NULL AND NOT isnan(mass_g) AND mass_g <> 0
    AND year IS NOT NULL AND year BETWEEN 1800 AND 2100)
"""

CLEAN_CATALOGUE_SQL = PREPARED_SQL + "SELECT * EXCLUDE (mass_g_log10) FROM prepared"
PREPARE_LOG_MASS_SQL = PREPARED_SQL + "SELECT * FROM prepared"


def clean_catalogue(spark: SparkSession, data_dir: str, output: str | None = None) -> DataFrame:
    """Snake-case names, label scientific types, drop incomplete, zero-mass and out-of-range rows.

    Writes the cleaned table and returns it read back; the cleaning report
    (rows removed, final shape, renamed columns) is logged.
    """
    c = cleaned(spark, data_dir)
    out = write_and_read(c.df, output or output_path(spark, "clean_catalogue"))
    before = c.source.count()
    after = out.count()
    log.info("clean_catalogue report: %s", {"rows_removed": before - after,
                                            "final_shape": [after, len(out.columns)],
                                            "column_map": c.column_map})
    return out


def prepare_log_mass(spark: SparkSession, data_dir: str, output: str | None = None) -> DataFrame:
    """The cleaned catalogue with base-10 log mass, written for later analysis steps."""
    return write_and_read(prepared(spark, data_dir), output or output_path(spark, "prepare_log_mass"))


CLASSIFY_SCIENTIFIC_TYPE_SQL = "WITH " + CLASSIFIED_SQL + \
    "\nSELECT id, recclass, scientific_type FROM classified"


def classify_scientific_type(spark: SparkSession, data_dir: str) -> DataFrame:
    """Label every submission with a scientific type by the ordered class rules."""
    rules = rules_from_table(tables.class_rules(spark, data_dir))
    l = tables.landings(spark, data_dir)
    return l.select("id", "recclass", label_by_rules(F.col("recclass"), rules).alias("scientific_type"))


SELECT_CATALOGUE_COLUMNS_SQL = "SELECT fall, mass_g, year FROM landings"


def select_catalogue_columns(spark: SparkSession, data_dir: str) -> DataFrame:
    """Requested columns in request order; a name the table lacks is ignored."""
    return prep.select_columns(tables.landings(spark, data_dir),
                               ["fall", "mass_g", "no_such_column", "year"])


NUMERIC_CATALOGUE_COLUMNS_SQL = "SELECT id, mass_g, year, reclat, reclong FROM landings"


def numeric_catalogue_columns(spark: SparkSession, data_dir: str) -> DataFrame:
    """Only the integer and floating columns, in table order."""
    return prep.select_numeric(tables.landings(spark, data_dir))


def snake_case_column_map(spark: SparkSession, data_dir: str) -> DataFrame:
    """How the upload files' header names change under snake-case cleaning.

    The header line of every upload file is reduced to its distinct text (one
    row when all files share a header); only that tiny result reaches the driver.
    """
    lines = tables.landing_lines(spark, data_dir)
    header = (lines.filter(F.col("line_no") == 1)
              .select(F.regexp_replace(F.regexp_replace("line", "^﻿", ""), "\r$", "").alias("h"))
              .distinct().limit(2).collect())
    if len(header) > 1:
        raise ValueError("upload files disagree on their header line")
    names = header[0]["h"].split(",") if header else []
    rows = changed_names(names)
    return spark.createDataFrame(rows, "old_name string, new_name string")


FILTER_BY_PREDICATE_SQL = "SELECT * FROM landings WHERE fall = 'Fell' AND year >= 1900"


def filter_by_predicate(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rows where a Spark SQL predicate holds (false or unknown drop)."""
    return prep.filter_expr(tables.landings(spark, data_dir), "fall = 'Fell' AND year >= 1900")


DROP_MISSING_ROWS_SQL = """SELECT * FROM landings
WHERE reclat IS NOT NULL AND NOT isnan(reclat) AND reclong IS NOT NULL AND NOT isnan(reclong)
  AND mass_g IS NOT NULL AND NOT isnan(mass_g)"""


def drop_missing_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rows with coordinates and mass present; an unknown listed column is ignored."""
    return prep.drop_missing(tables.landings(spark, data_dir),
                             ["reclat", "reclong", "mass_g", "not_a_column"])


CLEANING_REPORT_SQL = """WITH ruled AS (SELECT CASE WHEN reclat IS NULL OR reclong IS NULL OR mass_g IS NULL THEN 1
    WHEN mass_g = 0 THEN 2 WHEN year IS NULL OR year NOT BETWEEN 1800 AND 2100 THEN 3 ELSE 4 END AS rule FROM landings),
counts AS (SELECT count(*) AS n, count(*) FILTER (WHERE rule = 1) AS a, count(*) FILTER (WHERE rule = 2) AS b,
    count(*) FILTER (WHERE rule = 3) AS c FROM ruled)
SELECT rule, n_removed::BIGINT AS n_removed, n_left::BIGINT AS n_left, 12 AS n_columns FROM (
    SELECT 'missing' AS rule, a AS n_removed, n - a AS n_left FROM counts UNION ALL
    SELECT 'zero_mass', b, n - a - b FROM counts UNION ALL SELECT 'year_range', c, n - a - b - c FROM counts UNION ALL
    SELECT 'total', a + b + c, n - a - b - c FROM counts)"""


def cleaning_report(spark: SparkSession, data_dir: str, source: DataFrame | None = None) -> DataFrame:
    """Rows that each cleaning rule removes from the catalogue, and the shape that is left."""
    report = prep.removal_report(source if source is not None else tables.landings(spark, data_dir), CATALOGUE_CLEANING,
                                 ("missing", "zero_mass", "year_range"))
    return report.withColumn("n_columns", F.lit(len(cleaned(spark, data_dir, source).df.columns)))


DROP_ZERO_MASS_SQL = "SELECT * FROM landings WHERE mass_g IS NOT NULL AND NOT isnan(mass_g) AND mass_g <> 0"


def drop_zero_mass(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rows whose mass is present and not zero."""
    return prep.drop_zeros(tables.landings(spark, data_dir), ["mass_g"])


YEAR_RANGE_FILTER_SQL = "SELECT * FROM landings WHERE year BETWEEN 1800 AND 2100"


def year_range_filter(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rows with 1800 <= year <= 2100; a missing year drops."""
    return prep.filter_range(tables.landings(spark, data_dir), "year", 1800, 2100)


FALL_VALUE_FILTER_SQL = "SELECT * FROM landings WHERE fall = 'Found'"


def fall_value_filter(spark: SparkSession, data_dir: str, value: str = "Found",
                      keep: bool = True) -> DataFrame:
    """Rows whose fall equals a value (or differs, with keep=False); counts are logged."""
    l = tables.landings(spark, data_dir)
    counts = prep.filter_value_counts(l, "fall", value, keep).collect()[0]
    log.info("fall_value_filter: %d rows before, %d after", counts["rows_before"], counts["rows_after"])
    return prep.filter_value(l, "fall", value, keep)


FINITE_LOG_MASS_SQL = """SELECT id, log10(mass_g) AS mass_g_log10 FROM landings
WHERE mass_g > 0 AND NOT isnan(mass_g) AND NOT isinf(mass_g)"""


def finite_log_mass(spark: SparkSession, data_dir: str) -> DataFrame:
    """id and log10(mass) for rows whose log is finite."""
    l = tables.landings(spark, data_dir)
    x = l.select("id", prep.transform_column(F.col("mass_g"), "log10").alias("mass_g_log10"))
    return prep.filter_finite(x, "mass_g_log10")


TRANSFORM_MASS_VARIABLE_SQL = """SELECT *, CASE WHEN mass_g > 0 THEN log10(mass_g)
  WHEN mass_g = 0 THEN '-inf'::DOUBLE WHEN mass_g < 0 THEN 'nan'::DOUBLE ELSE mass_g END AS mass_g_log10
FROM landings"""


def transform_mass_variable(spark: SparkSession, data_dir: str, method: str = "log10",
                            add_constant: float = 0.0) -> DataFrame:
    """Every row with mass_g_<method> = f(mass_g + constant) appended."""
    return prep.transform_variable(tables.landings(spark, data_dir), ["mass_g"], method, add_constant)


CLASS_COUNTS_SQL = "SELECT recclass, count(*)::BIGINT AS n FROM landings GROUP BY recclass"


def class_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Row count per class exactly as written, largest first."""
    return describe.group_counts(tables.landings(spark, data_dir), "recclass")


TOP_CLASSES_SQL = """SELECT row_number() OVER (ORDER BY n DESC, recclass ASC NULLS LAST)::INTEGER AS rank, recclass, n
FROM (SELECT recclass, count(*)::BIGINT AS n FROM landings GROUP BY recclass)
ORDER BY n DESC, recclass ASC NULLS LAST LIMIT 10"""


def top_classes(spark: SparkSession, data_dir: str, top_n: int = 10,
                min_count: int | None = None) -> DataFrame:
    """The most frequent classes with their rank and count."""
    return describe.top_groups(tables.landings(spark, data_dir), "recclass", top_n, min_count)


FREQUENT_CLASS_ROWS_SQL = """WITH counts AS (SELECT recclass, count(*) AS n FROM landings GROUP BY recclass),
kept AS (SELECT recclass FROM (SELECT * FROM counts ORDER BY n DESC, recclass ASC NULLS LAST LIMIT 20) WHERE n >= 1000)
SELECT l.* FROM landings l WHERE l.recclass IN (SELECT recclass FROM kept)
   OR (l.recclass IS NULL AND EXISTS (SELECT 1 FROM kept WHERE recclass IS NULL))"""


def frequent_class_rows(spark: SparkSession, data_dir: str, top_n: int = 20,
                        min_count: int = 1000) -> DataFrame:
    """Rows of the top classes by count that also reach the minimum count."""
    rows, kept = describe.filter_by_frequency(tables.landings(spark, data_dir), "recclass",
                                              top_n, min_count)
    classes = [(r["recclass"], r["n"]) for r in kept.collect()]
    log.info("frequent_class_rows kept %d rows of the classes %s", sum(n for _, n in classes), classes)
    return rows


DISTINCT_RECORDS_APPROX_SQL = None  # approximate by design; see tests for the error bound


def distinct_records_approx(spark: SparkSession, data_dir: str) -> DataFrame:
    """Exact rows and HyperLogLog distinct ids per fall group (about 1% error)."""
    return describe.approx_distinct(tables.landings(spark, data_dir), ["fall"], "id", 0.01)


RECORD_REVISIONS_SQL = """WITH v AS (SELECT DISTINCT * FROM landings)
SELECT id, count(*)::BIGINT AS n_versions, min(submitted_at) AS first_submitted, max(submitted_at) AS last_submitted,
  list_sort(list_filter([
    CASE WHEN count(DISTINCT fall) > 1 OR (count(fall) > 0 AND count(fall) < count(*)) THEN 'fall' END,
    CASE WHEN count(DISTINCT geo_location) > 1 OR (count(geo_location) > 0 AND count(geo_location) < count(*)) THEN 'geo_location' END,
    CASE WHEN count(DISTINCT id) > 1 THEN 'id' END,
    CASE WHEN count(DISTINCT mass_g) > 1 OR (count(mass_g) > 0 AND count(mass_g) < count(*)) THEN 'mass_g' END,
    CASE WHEN count(DISTINCT name) > 1 OR (count(name) > 0 AND count(name) < count(*)) THEN 'name' END,
    CASE WHEN count(DISTINCT nametype) > 1 OR (count(nametype) > 0 AND count(nametype) < count(*)) THEN 'nametype' END,
    CASE WHEN count(DISTINCT recclass) > 1 OR (count(recclass) > 0 AND count(recclass) < count(*)) THEN 'recclass' END,
    CASE WHEN count(DISTINCT reclat) > 1 OR (count(reclat) > 0 AND count(reclat) < count(*)) THEN 'reclat' END,
    CASE WHEN count(DISTINCT reclong) > 1 OR (count(reclong) > 0 AND count(reclong) < count(*)) THEN 'reclong' END,
    CASE WHEN count(DISTINCT year) > 1 OR (count(year) > 0 AND count(year) < count(*)) THEN 'year' END
  ], lambda x: x IS NOT NULL)) AS changed
FROM v GROUP BY id HAVING count(*) >= 2"""


def record_revisions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Ids submitted in two or more distinct versions, with the fields that changed.

    A field changed if its versions hold two different values, or a value and
    a null.  Min/max/count are combinable, so one partially aggregated shuffle
    on id suffices after removing exact repeats.  An id with a single row has no
    revision, so a first pass over the ids alone tells which rows to compare.
    """
    l = tables.landings(spark, data_dir)
    ensure_checkpoint_dir(spark)
    seen = Observation()
    ids = l.groupBy("id").agg(F.count(F.lit(1)).alias("n")).observe(
        seen, F.sum("n").alias("rows"), F.sum(F.when(F.col("n") > 1, F.col("n"))).alias("repeated"))
    repeated = ids.filter("n > 1").select("id").checkpoint()
    # Where most rows belong to repeated ids, picking them out costs more than it saves.
    if (seen.get["repeated"] or 0) <= (seen.get["rows"] or 0) / 2:
        rows = with_group_values(l, repeated, ["id"])
    else:
        rows = l
    versions = rows.dropDuplicates()
    others = sorted(c for c in LANDINGS_COLUMNS if c != "submitted_at")
    aggs = [F.count(F.lit(1)).alias("n_versions"), F.min("submitted_at").alias("first_submitted"),
            F.max("submitted_at").alias("last_submitted")]
    for c in others:
        aggs += [F.min(c).alias(f"_min_{c}"), F.max(c).alias(f"_max_{c}"),
                 F.count(c).alias(f"_cnt_{c}")]
    g = versions.groupBy("id").agg(*aggs).filter(F.col("n_versions") >= 2)
    flags = []
    for c in others:
        differs = ((F.col(f"_min_{c}") != F.col(f"_max_{c}"))
                   | ((F.col(f"_cnt_{c}") > 0) & (F.col(f"_cnt_{c}") < F.col("n_versions"))))
        flags.append(F.when(differs, F.lit(c)))
    return g.select("id", "n_versions", "first_submitted", "last_submitted",
                    F.array_compact(F.array(*flags)).alias("changed"))


EXPORT_CATALOGUE_CSV_SQL = "SELECT * FROM landings"


def export_catalogue_csv(spark: SparkSession, data_dir: str, output: str | None = None) -> DataFrame:
    """Write the catalogue as a headered CSV folder (NA for missing) and read it back."""
    l = tables.landings(spark, data_dir)
    path = output or output_path(spark, "catalogue_csv")
    csv.write_csv(l, path)
    return csv.read_csv(spark, path, l.schema)
