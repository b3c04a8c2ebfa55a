"""Shared inputs of the catalogue jobs: the cleaned and log-mass-prepared catalogue."""

from __future__ import annotations

import logging

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from statframe.functions.rules import rules_from_table
from statframe.operators.prep import CleanSpec, Cleaned, clean_data, transform_column
from statframe.sources import tables

log = logging.getLogger("statframe.jobs")

# The scenario's cleaning: coordinates and mass present, mass not zero,
# year within 1800-2100 inclusive.
CATALOGUE_CLEANING = CleanSpec(clean_colnames=True, na_cols=["reclat", "reclong", "mass_g"],
                               zero_cols=["mass_g"], filter_col="year", min_val=1800, max_val=2100)


def cleaned(spark: SparkSession, data_dir: str, source: DataFrame | None = None) -> Cleaned:
    rules = rules_from_table(tables.class_rules(spark, data_dir))
    src = source if source is not None else tables.landings(spark, data_dir)
    return clean_data(src, CATALOGUE_CLEANING, rules)


def with_log_mass(df: DataFrame) -> DataFrame:
    return df.withColumn("mass_g_log10", transform_column(F.col("mass_g"), "log10"))


def prepared(spark: SparkSession, data_dir: str, source: DataFrame | None = None) -> DataFrame:
    """The cleaned catalogue with mass_g_log10: the input of every analysis step."""
    return with_log_mass(cleaned(spark, data_dir, source).df)


def write_and_read(df: DataFrame, path: str) -> DataFrame:
    """Write a table (replacing earlier output) and return it read back from storage."""
    df.write.mode("overwrite").parquet(path)
    return df.sparkSession.read.parquet(path)
