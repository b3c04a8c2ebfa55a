"""Catalogue tables stored as Parquet, one file or folder per table."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

# Columns of a catalogue submission, in table order.
LANDINGS_COLUMNS = [
    "name", "id", "nametype", "recclass", "mass_g", "fall", "year",
    "reclat", "reclong", "geo_location", "submitted_at",
]


def table_path(data_dir: str, name: str) -> str:
    """Where a table is stored: one Parquet file, or a folder of them."""
    return f"{data_dir.rstrip('/')}/{name}.parquet"


def stream_path(data_dir: str, name: str) -> str:
    """The table as a file stream's source, which takes a single file only if it is named by a pattern."""
    return f"{data_dir.rstrip('/')}/{name}.parque[t]"


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read ``<data_dir>/<name>.parquet``."""
    return spark.read.parquet(table_path(data_dir, name))


def landings(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "landings")


def class_rules(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "class_rules")


def feature_weights(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "feature_weights")


def landing_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "landing_lines")
