"""Near-duplicate documents: MinHash with tensored banding, then exact comparison.

Two collections of small hash groups are computed for each document, and every
pair of one group from each forms a table key.  The square of a number of tables
thus needs only twice that number of groups of minhashes.  Documents that meet in a table are candidates;
chains of candidates are gathered, and within them links are decided on the
full shingle sets.

Documents with equal sets are one from the start, so that a mass of copies
costs as much as one document.  A gathering too large for one task is cut into
blocks that are compared with each other, as described at ``_link_blocks``.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from statframe.llm.packing import pack, runs, shard_bounds, unpack
from statframe.llm.rows import map_text
from statframe.llm.words import LOWER, hash_words, mix, split_words, text_bytes, window_hashes
from statframe.operators.components import connected_components
from statframe.session import ensure_checkpoint_dir
from statframe.sources.tables import read_table

#: Minhashes in a hash group, and the chance that two documents as similar as asked for
#: agree in no group of one collection.
ROWS, MISSED = 4, 0.001
#: Table keys that one shard looks up, and shingles that one task compares.
SHARD_KEYS, TASK_SHINGLES = 2_000_000, 2_000_000
#: Documents of a large gathering that every one of its blocks is first compared with.
PIVOTS = 32


def collection_size(percent: int) -> int:
    """Hash groups that each of the two collections needs for this similarity."""
    same = min(max(percent, 1) / 100, 0.999) ** ROWS
    return int(np.ceil(np.log(MISSED) / np.log(1 - same)))


def shingle_sets(texts: pa.Array, shingle: int) -> tuple[np.ndarray, np.ndarray]:
    """Distinct shingles of each text by hash, end to end, and their number per text.

    A text with fewer words than a shingle has its whole word sequence as one.
    """
    data, offsets = text_bytes(texts)
    data = LOWER[data]
    starts, ends, first = split_words(data, offsets)
    words, count = hash_words(data, starts, ends), np.diff(first)
    hashes = [window_hashes(words, first, shingle)[:2]]
    for size in range(1, shingle):
        h, text, _ = window_hashes(words, first, size)
        whole = count[text] == size
        hashes.append((mix(h[whole] + np.uint64(size)), text[whole]))
    h, text = (np.concatenate(part) for part in zip(*hashes))
    order = np.argsort(text, kind="stable")
    ends = np.searchsorted(text[order], np.arange(len(texts)), "right")
    sets = [np.unique(part) for part in np.split(h[order], ends[:-1])] if len(texts) else []
    return np.concatenate([np.zeros(0, np.uint64), *sets]), np.array([len(s) for s in sets], np.int64)


def _signatures(shingle: int, tables: int) -> Callable[[pa.Array], list[pa.Array]]:
    """Set size, a 128-bit digest of the set, and the hash groups of each text."""
    multipliers = mix(np.arange(1, 2 * tables * ROWS + 1, dtype=np.uint64)) | np.uint64(1)

    def run(texts: pa.Array) -> list[pa.Array]:
        shingles, sizes = shingle_sets(texts, shingle)
        full = np.flatnonzero(sizes)
        groups = np.zeros((len(texts), 2 * tables), np.uint64)
        digest = np.zeros((2, len(texts)), np.uint64)
        if len(full):
            start = (np.cumsum(sizes) - sizes)[full]
            digest[0, full] = np.add.reduceat(shingles, start)
            digest[1, full] = np.add.reduceat(mix(shingles ^ multipliers[0]), start)
            for k, by in enumerate(multipliers):
                groups[full, k // ROWS] = mix(groups[full, k // ROWS] + np.minimum.reduceat(shingles * by, start))
        return [pa.array(sizes), pa.array(digest[0].view(np.int64)), pa.array(digest[1].view(np.int64)),
                pa.array([row.tobytes() for row in groups], pa.binary())]
    return run


def _table_keys(groups: pa.Array, tables: int) -> np.ndarray:
    """All pairs of a group of the first collection and one of the second, per document."""
    half = np.frombuffer(b"".join(groups.to_pylist()), np.uint64).reshape(-1, 2, tables)
    table = np.arange(tables * tables, dtype=np.uint64).reshape(tables, tables)
    return mix(mix(half[:, 0, :, None] + table) + half[:, 1, None, :]).reshape(len(half), -1)


def _meet(keys: np.ndarray, docs: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """For sorted keys: which rows stand for a key of a smaller document; those pairs of documents, once each."""
    start, size = runs(keys)
    low = np.repeat(np.minimum.reduceat(docs, start), size) if len(start) else docs
    later = docs > low
    pairs = np.unique(np.stack((docs[later], low[later]), 1), axis=0) if later.any() else np.zeros((0, 2), np.int64)
    return later, pairs[:, 0], pairs[:, 1]


def candidate_links(signatures: DataFrame, tables: int, shards: int) -> DataFrame:
    """(node, low): each document with the smallest one in each of its tables' buckets."""
    def spread(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for at in range(0, batch.num_rows, 8192):
                part = batch.slice(at, 8192)
                docs = np.repeat(part.column("id").to_numpy(), tables * tables)
                keys = _table_keys(part.column("groups"), tables).ravel()
                order = np.argsort(keys)
                keys, docs = keys[order], docs[order]
                later, node, low = _meet(keys, docs)
                keys, docs = keys[~later], docs[~later]
                bounds = shard_bounds(keys, shards)
                rows = [(k, pack(keys[a:b]), pack(docs[a:b], ordered=False), None) for k, (a, b) in enumerate(zip(bounds[:-1], bounds[1:])) if a < b]
                rows.append((at // 8192 % shards, None, pack(node), pack(low)))
                yield pa.RecordBatch.from_arrays([pa.array(c, k) for c, k in zip(zip(*rows), (pa.int32(), *[pa.binary()] * 3))],
                                                 ["shard", "keys", "node", "low"])

    def search(group: pa.Table) -> pa.Table:
        asked, found = group.filter(pc.is_valid(group["keys"])), group.filter(pc.is_null(group["keys"]))
        keys, docs = unpack(asked["keys"], np.uint64), unpack(asked["node"], np.int64, ordered=False)
        order = np.argsort(keys)
        _, node, low = _meet(keys[order], docs[order])
        return pa.table({"node": np.concatenate((node, unpack(found["node"], np.int64))),
                         "low": np.concatenate((low, unpack(found["low"], np.int64)))})

    return (signatures.select("id", "groups").mapInArrow(spread, "shard int, keys binary, node binary, low binary")
            .groupBy("shard").applyInArrow(search, "node long, low long"))


class Sets:
    """Shingle sets with an index from each shingle to the documents that have it."""

    def __init__(self, texts: pa.ChunkedArray, shingle: int) -> None:
        self.shingles, self.sizes = [], []
        for chunk in texts.chunks:
            for at in range(0, len(chunk), 1000):
                shingles, sizes = shingle_sets(chunk.slice(at, 1000), shingle)
                self.shingles.append(shingles)
                self.sizes.append(sizes)
        flat = np.concatenate([np.zeros(0, np.uint64), *self.shingles])
        self.sizes = np.concatenate([np.zeros(0, np.int64), *self.sizes])
        _, self.flat = np.unique(flat, return_inverse=True)
        self.ends = np.cumsum(self.sizes)
        order = np.argsort(self.flat, kind="stable")
        self.holders = np.repeat(np.arange(len(self.sizes)), self.sizes)[order]
        self.index = np.concatenate(([0], np.cumsum(np.bincount(self.flat))))

    def linked(self, doc: int, percent: int) -> np.ndarray:
        """Documents whose set has at least ``percent`` of the union in common with that of ``doc``."""
        own = self.flat[self.ends[doc] - self.sizes[doc]:self.ends[doc]]
        start, count = self.index[own], self.index[own + 1] - self.index[own]
        rows = np.arange(count.sum()) + np.repeat(start - (np.cumsum(count) - count), count)
        shared = np.bincount(self.holders[rows], minlength=len(self.sizes))
        return np.flatnonzero((100 * shared >= percent * (self.sizes[doc] + self.sizes - shared)) & (shared > 0))


def _link_all(shingle: int, percent: int) -> Callable[[pa.Table], pa.Table]:
    """Components of all documents in a group: (node, low)."""
    def run(group: pa.Table) -> pa.Table:
        group = group.sort_by("id")
        ids, sets = group["id"].to_numpy(), Sets(group["text"], shingle)
        low = np.full(len(ids), -1)
        for first in range(len(ids)):
            if low[first] >= 0:
                continue
            low[first], todo = first, [first]
            while todo:
                near = sets.linked(todo.pop(), percent)
                near = near[low[near] < 0]
                low[near] = first
                todo += near.tolist()
        return pa.table({"node": ids, "low": ids[low]})
    return run


def _link_askers(shingle: int, percent: int) -> Callable[[pa.Table], pa.Table]:
    """Links between the documents that ask and those of a block: (node, low)."""
    def run(group: pa.Table) -> pa.Table:
        ids, sets = group["id"].to_numpy(), Sets(group["text"], shingle)
        pairs = [(ids[k], ids[other]) for k in np.flatnonzero(group["asks"].to_numpy())
                 for other in sets.linked(k, percent) if other != k]
        return pa.table({"node": pa.array([a for a, _ in pairs], pa.int64()), "low": pa.array([b for _, b in pairs], pa.int64())})
    return run


def _link_blocks(members: DataFrame, shingle: int, percent: int) -> DataFrame:
    """Links within gatherings that exceed one task: ``members`` has root, block, blocks, id, n_shingles and text.

    Each block is linked within itself and with a few pivots that all blocks
    get, which joins most of a mass of near copies.  Of what then remains apart,
    all documents outside the gathering's largest part are compared with every
    block.  Every pair that could still join two parts is among those.  They are
    dealt into blocks of their own first, so that a task never holds more than two
    blocks, however many documents remain apart.
    """
    rank = F.row_number().over(Window.partitionBy("root", "block").orderBy("id"))
    pivots = members.withColumn("rank", rank).where((F.col("block") == 0) & (F.col("rank") <= PIVOTS)).drop("rank")
    everywhere = F.explode(F.sequence(F.lit(0), F.col("blocks") - 1))
    spread = members.unionByName(pivots.withColumn("block", everywhere).where("block > 0"))
    links = spread.groupBy("root", "block").applyInArrow(_link_all(shingle, percent), "node long, low long").checkpoint()
    part = connected_components(links)
    placed = members.join(part.select(F.col("node").alias("id"), "low"), "id", "left").withColumn("low", F.coalesce("low", "id"))
    sizes = placed.groupBy("root", "low").count()
    largest = sizes.groupBy("root").agg(F.max_by("low", F.struct("count", "low")).alias("largest"))
    apart = placed.join(largest, "root").where("low != largest").select("id", "root", "n_shingles").checkpoint()
    askings = apart.groupBy("root").agg(F.ceil(F.sum("n_shingles") / TASK_SHINGLES).cast("int").alias("askings"))
    members = members.join(askings, "root")
    asks = members.join(apart.select("id").distinct(), "id", "left_semi").select(
        "root", F.pmod(F.xxhash64("id", F.lit(1)), F.col("askings")).cast("int").alias("asking"), everywhere.alias("block"),
        "id", "text", F.lit(True).alias("asks"))
    asked = members.select("root", F.explode(F.sequence(F.lit(0), F.col("askings") - 1)).alias("asking"), "block",
                           "id", "text", F.lit(False).alias("asks"))
    more = asked.unionByName(asks).groupBy("root", "asking", "block").applyInArrow(
        _link_askers(shingle, percent), "node long, low long")
    return links.unionByName(more)


def near_duplicates(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", shingle: int = 5,
                    percent: int = 80) -> DataFrame:
    """Groups of documents that are linked, directly or through others, by similar word shingles.

    Two documents are linked if ``percent`` hundredths of their distinct
    shingles (A-Z lowered) are common to both.  Returns the id, ``n_shingles``,
    ``component_id`` (the smallest id of the group) and ``kept``, true for the
    document that has it.  A null, empty or blank text has no shingles and no
    links; a row with a null id is kept, in no component.  Repeated rows get
    equal results.  Rows that share an id but not a text are judged by their
    own texts.  Other columns are ignored.
    """
    ensure_checkpoint_dir(docs.sparkSession)
    tables = collection_size(percent)
    texts = docs.select(F.col(id_col).cast("long").alias("id"), F.col(text_col).alias("text"))
    signed = map_text(texts, "text", ["id"], lambda: _signatures(shingle, tables),
                      "n_shingles long, set_a long, set_b long, groups binary").checkpoint()
    worded = signed.where("n_shingles > 0 AND id IS NOT NULL")
    first = worded.groupBy("set_a", "set_b").agg(F.min("id").alias("first"))
    classes = signed.drop("groups").join(first, ["set_a", "set_b"], "left")
    ones = worded.join(first, ["set_a", "set_b"]).where("id = first").select("id", "n_shingles", "groups")
    shards = signed.count() * tables**2 // SHARD_KEYS + 1

    gathered = connected_components(candidate_links(ones, tables, shards))
    members = gathered.select(F.col("node").alias("id"), F.col("low").alias("root")).unionByName(
        gathered.select(F.col("low").alias("id"), F.col("low").alias("root")).distinct())
    members = members.join(ones.select("id", "n_shingles"), "id").checkpoint()
    sizes = members.groupBy("root").agg(F.sum("n_shingles").alias("size"))
    total = sizes.agg(F.sum("size"), F.max("size")).first()
    blocks = F.ceil(F.col("size") / TASK_SHINGLES).cast("int")
    members = members.join(sizes.withColumn("blocks", blocks).drop("size"), "root")
    members = members.select("id", "root", "n_shingles", "blocks", F.pmod(F.xxhash64("id"), F.col("blocks")).cast("int").alias("block"))
    members = members.join(texts, "id")

    bins = (total[0] or 0) // TASK_SHINGLES * 2 + 1  # small gatherings share tasks
    links = (members.where("blocks = 1").select(F.pmod(F.xxhash64("root"), F.lit(bins)).alias("bin"), "id", "text")
             .groupBy("bin").applyInArrow(_link_all(shingle, percent), "node long, low long"))
    if (total[1] or 0) > TASK_SHINGLES:
        links = links.unionByName(_link_blocks(members.where("blocks > 1"), shingle, percent))
    component = connected_components(links).select(F.col("node").alias("first"), "low")
    found = classes.join(component, "first", "left").withColumn("component_id", F.coalesce("low", "first", "id"))
    return found.select(F.col("id").alias(id_col), "n_shingles", "component_id",
                        F.coalesce(F.col("id") == F.col("component_id"), F.lit(True)).alias("kept"))


def document_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Near-duplicate group of every document: 85 % of 3-word shingles in common."""
    return near_duplicates(read_table(spark, data_dir, "documents"), shingle=3, percent=85)
