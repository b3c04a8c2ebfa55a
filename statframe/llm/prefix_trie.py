"""Trie of conversation openings: how many conversations share each sequence of first turns.

A node stands for a distinct sequence of first turns.  Its totals cover its
whole subtree, which may be as deep as the longest conversation.  Depths are cut
into bands of fixed height.  Nodes first pass their values to their ancestors
within a band only; the sums at the bands' top nodes form a trie of their own,
shallower by the height of a band, that is summed in the same way; then each
band's completed totals go to the nodes of the band above.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from statframe.session import ensure_checkpoint_dir

#: Depths in a band: a node passes values to at most this many ancestors.
BAND_HEIGHT = 8
#: At most this many nodes with many children are broadcast.
BROADCAST_NODES = 10_000

ROOT = bytes(16)
_STEPS = ("key binary, conv_id long, depth int, words int, ends boolean, "
          "above array<struct<level: int, key: binary>>")


def gather_turns(rows: DataFrame) -> DataFrame:
    """One row per conversation: conv_id and ``turns``, its (role, text) in order.

    Turns follow their number, a missing number first and ties by role and
    text; a null role or text is empty.  Repeated rows are repeated turns, rows
    without a conv_id belong to no conversation, and other columns are ignored.
    """
    turn = F.struct("turn", F.coalesce("role", F.lit("")).alias("role"), F.coalesce("text", F.lit("")).alias("text"))
    ordered = rows.where("conv_id IS NOT NULL").groupBy("conv_id").agg(F.sort_array(F.collect_list(turn)).alias("turns"))
    return ordered.select("conv_id", F.transform("turns", lambda t: F.struct(t["role"].alias("role"), t["text"].alias("text"))
                                                 ).alias("turns"))


def _path_keys(turns: list[dict], band: int) -> Iterator[tuple[bytes, int, int, list[tuple[int, bytes]]]]:
    """Key, depth, words of the last text and ancestors of each node on a conversation's way down.

    A depth is on level n if band**n divides it.  On each of its levels, a node
    names its ancestors of that level within the band of its parent, nearest last.
    """
    yield ROOT, 0, 0, []
    key, recent = ROOT, [[ROOT]]
    for depth, turn in enumerate(turns, 1):
        role, text = (turn["role"] or "").encode(), (turn["text"] or "").encode()
        key = hashlib.blake2b(b"%b%d:%b%b" % (key, len(role), role, text), digest_size=16).digest()
        above, level, place = [], 0, depth
        while True:
            if level == len(recent):
                recent.append([ROOT])
            above += [(level, k) for k in recent[level]]
            recent[level] = [key] if place % band == 0 else [*recent[level], key]
            if place % band:
                break
            level, place = level + 1, place // band
        yield key, depth, len(text.split()), above


def _steps(conversations: DataFrame, band: int) -> DataFrame:
    """One row for each conversation and node on its way, without texts."""

    def walk(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        names = ["key", "conv_id", "depth", "words", "ends", "above"]
        kinds = [pa.binary(), pa.int64(), pa.int32(), pa.int32(), pa.bool_(),
                 pa.list_(pa.struct([("level", pa.int32()), ("key", pa.binary())]))]
        out = []
        for batch in batches:
            for at in range(batch.num_rows):
                conv_id, turns = (batch.column(c)[at].as_py() for c in ("conv_id", "turns"))
                for key, depth, words, above in _path_keys(turns or [], band):
                    out.append((key, conv_id, depth, words, depth == len(turns or []), above))
                    if len(out) == 5000:
                        yield pa.RecordBatch.from_arrays([pa.array(c, k) for c, k in zip(zip(*out), kinds)], names)
                        out = []
        if out:
            yield pa.RecordBatch.from_arrays([pa.array(c, k) for c, k in zip(zip(*out), kinds)], names)

    return conversations.select(F.col("conv_id").cast("long").alias("conv_id"), "turns").mapInArrow(walk, _STEPS)


def _end_digests(steps: DataFrame) -> DataFrame:
    """SHA-256 of the ids, in order, of the conversations that end at each node.

    Ids are joined in blocks of 65,536 numbers, so that however many
    conversations end at one node, they are put in order by many tasks.  Then
    one task reads a node's blocks as a stream.
    """
    blocks = (steps.where("ends").groupBy("key", F.shiftright("conv_id", 16).alias("block"))
              .agg(F.array_join(F.array_sort(F.collect_list("conv_id")).cast("array<string>"), ",").alias("ids")))

    def digest(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        key, running = None, hashlib.sha256()
        for batch in batches:
            keys, digests = [], []
            for new, ids in zip(batch.column("key").to_pylist(), batch.column("ids")):
                if new == key:
                    running.update(b",")
                else:
                    if key is not None:
                        keys.append(key)
                        digests.append(running.hexdigest())
                    key, running = new, hashlib.sha256()
                running.update(ids.as_buffer())
            yield pa.RecordBatch.from_arrays([pa.array(keys, pa.binary()), pa.array(digests, pa.string())], ["key", "ends_sha256"])
        if key is not None:
            yield pa.RecordBatch.from_arrays([pa.array([key]), pa.array([running.hexdigest()])], ["key", "ends_sha256"])

    return blocks.repartition("key").sortWithinPartitions("key", "block").select("key", "ids").mapInArrow(
        digest, "key binary, ends_sha256 string")


def _pass_up(nodes: DataFrame, level: int, band: int) -> DataFrame:
    """Sums of ``leaves`` and ``saved`` over each node's subtree within its band, for the nodes of one level.

    At level 0 ``children`` are counted too, across bands.
    """
    inside = F.col("depth") % band ** (level + 1) != 0
    up = F.filter("above", lambda a: a["level"] == level)["key"]
    if level == 0:  # the parent hears from the top node of the next band as well
        up = F.when(inside, up).otherwise(F.slice(up, -1, 1))
    else:
        up = F.when(inside, up).otherwise(F.array().cast("array<binary>"))
    passed = nodes.select("leaves", "saved", inside.alias("inside"), F.posexplode(F.concat(F.array("key"), F.reverse(up))).alias("far", "key"))
    own = passed.select("key", (F.col("far") == 1).cast("long").alias("children"),
                        *[F.when(F.col("inside") | (F.col("far") == 0), F.col(c)).otherwise(0).alias(c) for c in ("leaves", "saved")])
    return own.groupBy("key").agg(*[F.sum(c).alias(c) for c in ("children", "leaves", "saved")])


def _subtree_sums(nodes: DataFrame, depth: int, band: int, level: int = 0) -> DataFrame:
    """key, ``children``, ``leaves`` and ``saved``, complete for every node of a level."""
    within = _pass_up(nodes, level, band)
    if band ** (level + 1) > depth:
        return within
    tops = nodes.where(F.col("depth") % band ** (level + 1) == 0).select("key", "depth", "above")
    complete = _subtree_sums(tops.join(within.drop("children"), "key"), depth, band, level + 1)
    below = (tops.where("depth > 0").join(complete, "key")
             .select(F.explode(F.filter("above", lambda a: a["level"] == level)["key"]).alias("key"),
                     F.lit(0).cast("long").alias("children"), "leaves", "saved"))
    return within.unionByName(below).groupBy("key").agg(*[F.sum(c).alias(c) for c in ("children", "leaves", "saved")])


def _with_parents(nodes: DataFrame, total: int) -> DataFrame:
    """Adds ``parent_conv_id``.  Nodes with very many children are few, so those are broadcast."""
    many = max(BROADCAST_NODES, total // BROADCAST_NODES)
    parents = nodes.where("n_children > 0").select(F.col("key").alias("parent"), F.col("conv_id").alias("parent_conv_id"), "n_children")
    large = F.broadcast(parents.where(F.col("n_children") > many).drop("n_children"))
    small = parents.where(F.col("n_children") <= many).drop("n_children")
    others = nodes.where("depth > 0")
    return (nodes.where("depth = 0").withColumn("parent_conv_id", F.lit(None).cast("long"))
            .unionByName(others.join(large, "parent"))
            .unionByName(others.join(large.select("parent"), "parent", "left_anti").join(small, "parent")))


def conversation_trie(conversations: DataFrame, band: int = BAND_HEIGHT) -> DataFrame:
    """One row for each distinct sequence of first turns, the empty one included.

    ``conversations`` has one row per conversation: conv_id and ``turns``, an
    array of (role, text) as :func:`gather_turns` makes it.  Null or no turns
    are a conversation that ends at the root, a null role or text is empty, and
    rows that repeat a conv_id are counted each.  Without conversations there
    are no nodes.

    Returns, for each node, ``conv_id`` (the smallest of its conversations),
    ``depth``, ``parent_conv_id`` (the parent's conv_id, null at the root),
    ``n_convs``, ``n_children``, ``n_leaves`` (childless nodes in its subtree),
    ``saved_tokens`` (words that need not be read again where conversations
    share turns: over the subtree, words of a node's last text for each
    conversation but one) and ``ends_sha256``, a digest of the ids of
    conversations that end there, in ascending order and joined by commas.
    """
    ensure_checkpoint_dir(conversations.sparkSession)
    steps = _steps(conversations.where("conv_id IS NOT NULL"), band).checkpoint()
    nodes = steps.groupBy("key").agg(
        F.min("conv_id").alias("conv_id"), F.count("*").alias("n_convs"), F.count_if("ends").alias("n_ends"),
        F.first("depth").alias("depth"), F.first("words").alias("words"), F.first("above").alias("above"))
    nodes = nodes.select("key", "conv_id", "n_convs", "depth", "above", (F.col("n_ends") == F.col("n_convs")).cast("long").alias("leaves"),
                         ((F.col("n_convs") - 1) * F.col("words")).alias("saved")).checkpoint()
    total, depth = nodes.agg(F.count("*"), F.max("depth")).first()
    sums = _subtree_sums(nodes, depth or 0, band)
    full = (nodes.drop("leaves", "saved").join(sums, "key").join(_end_digests(steps), "key", "left")
            .select("key", F.try_element_at(F.filter("above", lambda a: a["level"] == 0), F.lit(-1))["key"].alias("parent"),
                    "conv_id", "depth", "n_convs", F.col("children").alias("n_children"), F.col("leaves").alias("n_leaves"),
                    F.col("saved").alias("saved_tokens"), F.coalesce("ends_sha256", F.sha2(F.lit(""), 256)).alias("ends_sha256"))
            .checkpoint())
    return _with_parents(full, total).select(
        "conv_id", F.col("depth").cast("long").alias("depth"), "parent_conv_id", "n_convs", "n_children", "n_leaves",
        "saved_tokens", "ends_sha256")
