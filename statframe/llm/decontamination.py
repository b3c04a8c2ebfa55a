"""Benchmark decontamination with Spark functions only.

The benchmark's word windows form a broadcast hash set.  Each document's
windows are hashed in generated code, looked up there and compared word by
word where the hash is found.  Only hits and one row per document are shuffled.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from statframe.sources.tables import read_table

#: Words in a window; a shorter benchmark item is one window.
WINDOW = 10
#: Most benchmark windows broadcast at once; more are looked up in several passes.
BROADCAST_WINDOWS = 250_000

_BETWEEN_WORDS = r"[\x00-\x2F\x3A-\x60\x7B-\x7F]+"
_CAPITALS, _SMALL = "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"


def normal_words(text: Column) -> Column:
    """Words of letters and digits, with A-Z lowered; none for a null."""
    text = F.coalesce(text, F.lit(""))
    plain = F.octet_length(text) == F.char_length(text)  # lower() also changes É, so it serves ASCII texts only
    text = F.when(plain, F.lower(text)).otherwise(F.translate(text, _CAPITALS, _SMALL))
    return F.array_remove(F.split(text, _BETWEEN_WORDS), "")


def benchmark_windows(items: DataFrame, id_col: str = "item_id", text_col: str = "text") -> DataFrame:
    """Each different window with its hash, size and the items that hold it."""
    words = items.select(F.col(id_col).alias("item"), normal_words(F.col(text_col)).alias("words"))
    words = words.where(F.size("words") > 0).withColumn("size", F.least(F.size("words"), F.lit(WINDOW)))
    windows = words.select("item", "size", "words", F.explode(F.sequence(F.lit(1), F.size("words") - F.col("size") + 1)).alias("at"))
    windows = windows.select("item", "size", F.slice("words", F.col("at"), F.col("size")).alias("window"))
    return (windows.groupBy("size", "window").agg(F.collect_set("item").alias("items"))
            .withColumn("hash", F.xxhash64("window")))


def find_contamination(docs: DataFrame, items: DataFrame, id_col: str = "doc_id", text_col: str = "text",
                       item_id_col: str = "item_id", item_text_col: str = "text",
                       broadcast_windows: int = BROADCAST_WINDOWS) -> DataFrame:
    """Words, hit words and matching benchmark items of every document.

    Returns the id, ``n_words``, ``hit_words`` (sorted positions, from 1, of the
    words inside a benchmark window), ``items`` (sorted as text) and
    ``contaminated``.  A null or empty text has no words and hits nothing, and
    neither does any document if the benchmark is empty.  Rows that repeat both
    id and text give one row; different texts under one id give one each.
    Other columns of either table are ignored.
    """
    windows = benchmark_windows(items, item_id_col, item_text_col)
    facts = windows.groupBy("size").count().collect()  # at most WINDOW rows
    sizes = sorted(r["size"] for r in facts) or [WINDOW]
    passes = -(-sum(r["count"] for r in facts) // broadcast_windows) or 1

    words = docs.select(F.col(id_col).alias("id"), F.xxhash64(text_col).alias("text"), normal_words(F.col(text_col)).alias("words"))
    # Place 0 stands for the document itself, so that one without hits keeps a row.
    places = words.select("id", "text", "words", F.explode(F.sequence(
        F.lit(0), F.greatest(F.size("words") - sizes[0] + 1, F.lit(0)))).alias("at"))

    def window(size: Column | int) -> Column:
        return F.slice("words", F.greatest("at", F.lit(1)), size)

    if len(sizes) > 1:
        places = places.withColumn("length", F.explode(F.array(*map(F.lit, sizes))))
    else:
        places = places.withColumn("length", F.lit(sizes[0]))
    fits = (F.col("at") > 0) & (F.col("at") + F.col("length") - 1 <= F.size("words"))
    places = places.withColumn("key", F.when(fits, F.xxhash64(window(F.col("length")))))

    found = None
    for k in range(passes):
        part = windows.where(F.pmod(F.shiftright("hash", 8), F.lit(passes)) == k) if passes > 1 else windows
        same = (places["key"] == part["hash"]) & (window(F.col("length")) == part["window"])
        hits = places.join(F.broadcast(part), same, "left").where((F.col("at") == 0) | F.col("window").isNotNull())
        hits = hits.select("id", "text", F.size("words").alias("n_words"), "items",
                           F.when(F.col("at") > 0, F.sequence("at", F.col("at") + F.col("length") - 1)).alias("hit"))
        found = hits if found is None else found.unionByName(hits)
    merged = found.groupBy("id", "text").agg(
        F.max("n_words").cast("long").alias("n_words"), F.flatten(F.collect_list("hit")).alias("hit_words"),
        F.flatten(F.collect_set("items")).cast("array<string>").alias("items"))
    return merged.select(F.col("id").alias(id_col), "n_words", F.sort_array(F.array_distinct("hit_words")).alias("hit_words"),
                         F.sort_array(F.array_distinct("items")).alias("items"), (F.size("hit_words") > 0).alias("contaminated"))


def drop_contaminated(docs: DataFrame, items: DataFrame, id_col: str = "doc_id") -> DataFrame:
    """The documents that share no window with the benchmark, unchanged; those without an id stay."""
    found = find_contamination(docs, items, id_col).where("contaminated").select(id_col)
    return docs.join(found, id_col, "left_anti").select(docs.columns)


def document_contamination(spark: SparkSession, data_dir: str) -> DataFrame:
    """How much of every document stands in the benchmark, and in which of its items."""
    found = find_contamination(read_table(spark, data_dir, "documents"), read_table(spark, data_dir, "benchmark"))
    return found.select("doc_id", "n_words", F.size("hit_words").cast("long").alias("n_hit"),
                        F.size("items").cast("long").alias("n_items"),
                        F.sha2(F.array_join("items", ","), 256).alias("items_sha256"), "contaminated")
