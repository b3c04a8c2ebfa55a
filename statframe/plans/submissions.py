"""Jobs over the submission history: current table, streams and monthly counts."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from statframe.functions.rules import label_by_rules, rules_from_table
from statframe.plans.catalogue import CLASSIFIED_SQL
from statframe.plans.common import prepared
from statframe.session import output_path
from statframe.sources import tables
from statframe.sources.tables import LANDINGS_COLUMNS
from statframe.streaming import dedup, monthly, upsert

CURRENT_CATALOGUE_UPSERT_SQL = """SELECT * EXCLUDE (rn) FROM (
  SELECT *, row_number() OVER (PARTITION BY id ORDER BY submitted_at DESC, name DESC NULLS LAST,
    nametype DESC NULLS LAST, recclass DESC NULLS LAST, mass_g DESC NULLS LAST, fall DESC NULLS LAST,
    year DESC NULLS LAST, reclat DESC NULLS LAST, reclong DESC NULLS LAST, geo_location DESC NULLS LAST) AS rn
  FROM landings) WHERE rn = 1"""


def current_catalogue_upsert(spark: SparkSession, data_dir: str,
                             table: str | None = None) -> DataFrame:
    """Merge every submission into a current table keyed by id and return that table."""
    path = table or output_path(spark, "current_catalogue")
    upsert.merge_latest(tables.landings(spark, data_dir), path)
    return upsert.read_current(spark, path, LANDINGS_COLUMNS)


STREAM_CATALOGUE_UPSERT_SQL = CURRENT_CATALOGUE_UPSERT_SQL


def stream_catalogue_upsert(spark: SparkSession, data_dir: str,
                            table: str | None = None, checkpoint: str | None = None) -> DataFrame:
    """Stream the submissions, upserting each micro-batch into the current table."""
    base = output_path(spark, "stream_current_catalogue")
    path = table or f"{base}/table"
    q = upsert.stream_upsert(spark, tables.stream_path(data_dir, "landings"), tables.landings(spark, data_dir).schema, path,
                             checkpoint or f"{base}/checkpoint")
    q.awaitTermination()
    return upsert.read_current(spark, path, LANDINGS_COLUMNS)


STREAM_DEDUP_SUBMISSIONS_SQL = "SELECT DISTINCT * FROM landings"


def stream_dedup_submissions(spark: SparkSession, data_dir: str, table: str | None = None,
                             checkpoint: str | None = None) -> DataFrame:
    """Stream the submissions into an append-only table without exact repeats."""
    base = output_path(spark, "stream_dedup")
    path = table or f"{base}/table"
    q = dedup.stream_dedup(spark, tables.stream_path(data_dir, "landings"), tables.landings(spark, data_dir).schema, path,
                           checkpoint or f"{base}/checkpoint")
    q.awaitTermination()
    return dedup.read_deduplicated(spark, path, LANDINGS_COLUMNS)


MONTHLY_SUBMISSION_COUNTS_SQL = "WITH " + CLASSIFIED_SQL + """
SELECT date_trunc('month', submitted_at) AS month, scientific_type, count(*)::BIGINT AS n,
  count(DISTINCT id)::BIGINT AS n_ids FROM classified GROUP BY 1, 2"""


def monthly_submission_counts(spark: SparkSession, data_dir: str, table: str | None = None,
                              checkpoint: str | None = None) -> DataFrame:
    """Submissions and distinct ids per calendar month and scientific type, from a stream."""
    base = output_path(spark, "monthly_submissions")
    path = table or f"{base}/partials"
    rules = rules_from_table(tables.class_rules(spark, data_dir))
    schema = tables.landings(spark, data_dir).schema
    stream = (spark.readStream.schema(schema).parquet(tables.stream_path(data_dir, "landings"))
              .withColumn("scientific_type", label_by_rules(F.col("recclass"), rules)))
    q = monthly.stream_monthly(spark, stream, path, checkpoint or f"{base}/checkpoint")
    q.awaitTermination()
    return monthly.monthly_counts(spark.read.parquet(path))


def current_clean_catalogue(spark: SparkSession, data_dir: str, output: str | None = None) -> DataFrame:
    """The current (latest-version) catalogue, cleaned, with log mass; written as a table."""
    current = current_catalogue_upsert(spark, data_dir)
    out = output or output_path(spark, "current_clean_catalogue")
    prepared(spark, data_dir, current).write.mode("overwrite").parquet(out)
    return spark.read.parquet(out)
