"""Prepare a document table for language-model training, stage by stage.

``run(spark, folder)`` applies STAGES to ``<folder>/documents.parquet``.  Each
stage gets all documents that the one before kept, and its result is written to
shared storage before the next begins, so a lost executor repeats one stage at
most.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from statframe.llm.decontamination import drop_contaminated
from statframe.llm.near_dedup import near_duplicates
from statframe.llm.quality_rules import judge_quality
from statframe.llm.subwords import encode_texts, vocabulary_path
from statframe.llm.substring_dedup import remove_repeats
from statframe.session import output_path
from statframe.sources.tables import read_table


def keep_good_text(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Drop documents that the base rules, or rules learned from the labels, reject; null texts are among them."""
    whole = docs.select("doc_id", "text", F.struct(*docs.columns).alias("document"))
    judged = judge_quality(whole, read_table(spark, data_dir, "labels"), keep=["document"])
    return judged.where("kept").select("document.*")


def keep_one_of_each_group(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Of documents linked by 80 % of their 5-word shingles, keep the one with the smallest id.

    Of rows that repeat an id and its text, one stays; rows without an id all stay.
    """
    copies = near_duplicates(docs).where(~F.col("kept")).select("doc_id")
    left = docs.join(copies, "doc_id", "left_anti").select(docs.columns)
    once = left.where("doc_id IS NOT NULL").dropDuplicates(["doc_id", "text"])
    return once.unionByName(left.where("doc_id IS NULL"))


def cut_repeated_passages(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Cut passages that an earlier document holds too; a document may be left with an empty text."""
    whole = docs.select("doc_id", "text", F.struct(*docs.columns).alias("document"))
    cut = remove_repeats(whole, keep=["document"])
    new = {"text": F.col("text"), "n_chars": F.when(F.col("n_removed") > 0, F.char_length("text")).otherwise(
        F.col("document.n_chars")).cast("long") if "n_chars" in docs.columns else None}
    return cut.select(*[(new[c] if c in new else F.col(f"document.`{c}`")).alias(c) for c in docs.columns])


def drop_benchmark_text(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Drop documents that hold ten words in a row of a benchmark item, or a whole shorter item."""
    return drop_contaminated(docs, read_table(spark, data_dir, "benchmark"))


def encode(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Token ids of every text that is left."""
    coded = encode_texts(docs, vocabulary_path(), keep=["doc_id"])
    return coded.select("doc_id", F.size("ids").cast("long").alias("n_tokens"), "ids")


STAGES = [
    ("quality rules", keep_good_text),
    ("near duplicates", keep_one_of_each_group),
    ("repeated passages", cut_repeated_passages),
    ("benchmark text", drop_benchmark_text),
    ("token ids", encode),
]


def run(spark: SparkSession, data_dir: str) -> DataFrame:
    """Apply all stages to the documents and return the token ids of those kept."""
    folder = output_path(spark, "corpus_pipeline")
    docs = read_table(spark, data_dir, "documents")
    for number, (_, stage) in enumerate(STAGES, 1):
        path = f"{folder}/{number}"
        stage(spark, docs, data_dir).write.parquet(path)
        docs = spark.read.parquet(path)
    return docs
