"""Submissions per calendar month and scientific type from the submission stream.

Each micro-batch folds its rows into per (month, type, id) partial counts,
written under a folder named by the batch id (a replay overwrites its own
folder, so counts are exactly once).  No month is ever closed, so the stream
keeps no state and needs no watermark: a row that arrives weeks late lands in
its month's partials in whichever batch it arrives.  The final table sums the
partials per month and type and counts distinct ids exactly.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F


def month_of(ts: Column) -> Column:
    return F.date_trunc("month", ts)


def partial_counts(batch: DataFrame) -> DataFrame:
    return (batch.groupBy(month_of(F.col("submitted_at")).alias("month"), "scientific_type", "id")
            .agg(F.count(F.lit(1)).alias("n")))


def monthly_counts(partials: DataFrame) -> DataFrame:
    """Combine partial counts; distinct ids are exact (ids per month and type)."""
    per_id = partials.groupBy("month", "scientific_type", "id").agg(F.sum("n").alias("n"))
    return per_id.groupBy("month", "scientific_type").agg(
        F.sum("n").cast("long").alias("n"), F.count(F.lit(1)).cast("long").alias("n_ids"))


def stream_monthly(spark: SparkSession, stream: DataFrame, table_path: str, checkpoint: str):
    def handle(batch_df: DataFrame, batch_id: int) -> None:
        (partial_counts(batch_df).write.mode("overwrite")
         .parquet(f"{table_path}/batch_id={batch_id}"))

    return (stream.writeStream.foreachBatch(handle).option("checkpointLocation", checkpoint)
            .trigger(availableNow=True).start())
