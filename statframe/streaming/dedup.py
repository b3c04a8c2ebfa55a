"""Append-only catalogue table with exact repeats removed, fed by a stream.

Submissions that are equal in (id, submitted_at) are copies of one row, so
that pair is the dedup key.  The table is partitioned by batch id and by a
hash bucket of id.  Each micro-batch drops repeats within itself, reads only
the table's buckets that its ids fall in (partition pruning), anti-joins on
the key and appends the rest under its own batch folder.  A replayed batch
overwrites its folder from the earlier attempt, so a restart never appends
twice.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from statframe.session import path_exists

KEY = ["id", "submitted_at"]
BUCKETS = 64


def _bucket():
    return F.pmod(F.xxhash64(F.col("id")), F.lit(BUCKETS)).cast("int")


def append_new(batch: DataFrame, table_path: str, batch_id: int) -> None:
    spark = batch.sparkSession
    fresh = batch.dropDuplicates(KEY).withColumn("id_bucket", _bucket())
    if path_exists(spark, table_path):
        existing = spark.read.parquet(table_path)
        touched = [r[0] for r in fresh.select("id_bucket").distinct().collect()]  # at most BUCKETS values
        existing = existing.filter((F.col("batch_id") != batch_id) & F.col("id_bucket").isin(touched))
        fresh = fresh.join(existing.select(*KEY), KEY, "left_anti")
    (fresh.write.mode("overwrite").partitionBy("id_bucket")
     .parquet(f"{table_path}/batch_id={batch_id}"))


def stream_dedup(spark: SparkSession, source_dir: str, schema, table_path: str, checkpoint: str,
                 max_files_per_trigger: int | None = None):
    reader = spark.readStream.schema(schema)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    stream = reader.parquet(source_dir)

    def handle(batch_df: DataFrame, batch_id: int) -> None:
        append_new(batch_df, table_path, batch_id)

    return (stream.writeStream.foreachBatch(handle).option("checkpointLocation", checkpoint)
            .trigger(availableNow=True).start())


def read_deduplicated(spark: SparkSession, table_path: str, columns: list[str]) -> DataFrame:
    return spark.read.parquet(table_path).select(*columns)
