"""Removal of repeated passages by look-up of word windows in the whole corpus.

Every run of WINDOW words that a document with a smaller id also holds is a
repeated passage and goes.  Neighbouring windows with the same source join into
factors, which say where each passage came from.

The corpus is searched in blocks.  Each block lists its windows as
seeds, by hash.  A first look-up inside the block settles seeds that an earlier
document of the block holds, so a passage that many documents share leaves it
once.  The other seeds go to shards by hash range, and a shard, holding that
range of every block, finds each seed's earliest document.  The answers return
to the documents, where neighbouring seeds join into factors.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import reduce

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructField, StructType, _parse_datatype_string

from statframe.llm.packing import lengths, pack, runs, shard_bounds, unpack
from statframe.llm.words import covered, hash_words, mix, per_text, pieces, split_words, text_bytes, window_hashes
from statframe.sources.tables import read_table

#: Words in the shortest passage that counts as repeated.
WINDOW = 13
#: Text that one shard's seeds, and one group of documents being cut, come from.
SHARD_BYTES, GROUP_BYTES = 8 << 20, 8 << 20

_SEEDS = ("shard int, part int, seeds binary, words binary, firsts binary, docs binary, tags binary, places binary, "
          "sources binary, source_places binary")
_HITS = "part int, docs binary, tags binary, places binary, sources binary, source_places binary"
_HIT_KINDS = {"docs": np.int64, "tags": np.uint32, "places": np.int32, "sources": np.int64, "source_places": np.int32}


def _tags(words: np.ndarray, first: np.ndarray) -> np.ndarray:
    """A checksum of each text's words; it tells apart texts that share an id."""
    place = np.arange(len(words)) - np.repeat(first[:-1], np.diff(first))
    total = np.concatenate((np.zeros(1, np.uint64), np.cumsum(mix(words + place.astype(np.uint64)))))
    return (total[first[1:]] - total[first[:-1]]).astype(np.uint32)


def _earliest(seeds: np.ndarray, docs: np.ndarray, places: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """For sorted seeds: whether a smaller document has each too, the smallest that has it, and where."""
    start, size = runs(seeds)
    if not len(start):
        return np.zeros(0, bool), docs, places
    source = np.repeat(np.minimum.reduceat(docs, start), size)
    place = np.minimum.reduceat(np.where(docs == source, places, np.iinfo(np.int32).max), start)
    return docs > source, source, np.repeat(place, size).astype(np.int32)


# Ids often share factors with the number of parts; their upper bits, folded in, spread them.
_FOLDS = (7, 17, 31)


def part_of(ids: np.ndarray, parts: int) -> np.ndarray:
    """The part in which a document is cut."""
    return np.mod(reduce(np.bitwise_xor, [ids >> k for k in _FOLDS], ids), parts)


def part_column(ids: Column, parts: int) -> Column:
    """:func:`part_of` as a column."""
    return F.pmod(reduce(Column.bitwiseXOR, [F.shiftright(ids, k) for k in _FOLDS], ids), F.lit(parts)).cast("int")


def _hits(columns: dict[str, np.ndarray], parts: int) -> Iterator[dict]:
    """Rows of _HITS, one for each part that a document of the hits belongs to."""
    part = part_of(columns["docs"], parts)
    order = np.lexsort((columns["places"], columns["docs"], part))
    for start, size in zip(*runs(part[order])):
        rows = order[start:start + size]
        yield {"part": int(part[rows[0]]), **{k: pack(columns[k][rows].astype(kind)) for k, kind in _HIT_KINDS.items()}}


def _table(rows: list[dict], schema: str) -> pa.Table:
    kinds = [c.split() for c in schema.split(", ")]
    return pa.table({name: pa.array([r.get(name) for r in rows], pa.int32() if kind == "int" else pa.binary())
                     for name, kind in kinds})


def _block_seeds(shards: int, parts: int, window: int):
    """Seeds of each block of documents, and the hits found within it."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for number, block in enumerate(pieces(batches, "text")):
            data, offsets = text_bytes(block.column("text"))
            starts, ends, first = split_words(data, offsets)
            words = hash_words(data, starts, ends)
            ids, tags = block.column("id").to_numpy(), _tags(words, first)
            seeds, owner, word = window_hashes(words, first, window)
            order = np.argsort(seeds)
            seeds, owner, word = seeds[order], owner[order], word[order]
            place = (word - first[owner]).astype(np.int32)
            hit, source, source_place = _earliest(seeds, ids[owner], place)
            rows = [{"shard": (number + r["part"]) % shards, **r} for r in _hits(
                {"docs": ids[owner[hit]], "tags": tags[owner[hit]], "places": place[hit],
                 "sources": source[hit], "source_places": source_place[hit]}, parts)]
            seeds, owner, word = seeds[~hit], owner[~hit], word[~hit].astype(np.uint32)
            bounds = shard_bounds(seeds, shards)
            for shard, (a, b) in enumerate(zip(bounds[:-1], bounds[1:])):
                if a < b:
                    used = np.flatnonzero(np.bincount(owner[a:b]))
                    rows.append({"shard": shard, "seeds": pack(seeds[a:b]), "words": pack(word[a:b], ordered=False),
                                 "firsts": pack(first[used].astype(np.uint32)), "docs": pack(ids[used]), "tags": pack(tags[used])})
            yield from _table(rows, _SEEDS).to_batches()
    return run


def _search_shard(parts: int):
    """Find each seed's earliest document in one hash range; pass on what blocks found themselves."""
    def run(group: pa.Table) -> pa.Table:
        found = group.filter(pc.is_valid(group["part"]))
        asked = group.filter(pc.is_null(group["part"]))
        seeds, docs, tags = unpack(asked["seeds"], np.uint64), unpack(asked["docs"], np.int64), unpack(asked["tags"], np.uint32)
        # Words are numbered within their block; with the block's number on top, one search finds their documents.
        block = np.arange(asked.num_rows) << 32
        firsts = unpack(asked["firsts"], np.uint32) + np.repeat(block, lengths(asked["firsts"], np.uint32))
        words = unpack(asked["words"], np.uint32, ordered=False) + np.repeat(block, lengths(asked["words"], np.uint32))
        order = np.argsort(seeds)
        seeds, words = seeds[order], words[order]
        owner = np.searchsorted(firsts, words, "right") - 1
        places = (words - firsts[owner]).astype(np.int32)
        hit, source, source_place = _earliest(seeds, docs[owner], places)
        rows = list(_hits({"docs": docs[owner[hit]], "tags": tags[owner[hit]], "places": places[hit],
                           "sources": source[hit], "source_places": source_place[hit]}, parts))
        return pa.concat_tables([_table(rows, _HITS), found.select([c.split()[0] for c in _HITS.split(", ")])])
    return run


def parse_factors(docs: np.ndarray, places: np.ndarray, sources: np.ndarray,
                  source_places: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """First and last seed of each factor, for seeds in order of document and place.

    A factor goes on while the next word's seed stands next in the same source.
    """
    same = ((np.diff(docs) == 0) & (np.diff(sources) == 0) & (np.diff(places) == 1) & (np.diff(source_places) == 1))
    first = np.flatnonzero(np.concatenate((np.ones(min(len(docs), 1), bool), ~same)))
    return first, np.concatenate((first[1:], [len(docs)]))[:len(first)] - 1


def _cut(window: int):
    """Remove the factors from the texts of one group of documents."""
    def run(group: pa.Table, hits: pa.Table) -> pa.Table:
        texts = group["text"].combine_chunks()
        texts = texts if isinstance(texts, pa.Array) else pa.concat_arrays(texts.chunks)
        data, offsets = text_bytes(texts)
        starts, ends, first = split_words(data, offsets)
        column = {k: unpack(hits[k], kind) for k, kind in _HIT_KINDS.items()}
        ids = pc.fill_null(group["id"], 0).to_numpy()
        key = mix(ids.view(np.uint64)) ^ _tags(hash_words(data, starts, ends), first)
        hit_key = mix(column["docs"].view(np.uint64)) ^ column["tags"]
        order = np.lexsort((column["places"], hit_key))
        hit_key, column = hit_key[order], {k: v[order] for k, v in column.items()}
        low = np.searchsorted(hit_key, key, "left")
        count = np.where(group["id"].is_valid().to_numpy(), np.searchsorted(hit_key, key, "right") - low, 0)
        text = np.repeat(np.arange(len(ids)), count)
        row = np.arange(len(text)) - np.repeat(np.cumsum(count) - count, count) + np.repeat(low, count)

        gone = covered(first[text] + column["places"][row], window, len(starts))
        until = np.concatenate((starts[1:], [len(data)]))[:len(starts)]  # a word goes with the blanks after it
        last = first[1:][np.diff(first) > 0] - 1
        until[last] = offsets[1:][np.diff(first) > 0]
        step = np.zeros(len(data) + 1, np.int8)
        step[starts[gone]] += 1
        step[until[gone]] -= 1
        stay = np.cumsum(step[:-1], dtype=np.int8) == 0
        sizes = np.diff(offsets) - per_text((until - starts) * gone, first)
        new_offsets = np.concatenate(([0], np.cumsum(sizes))).astype(np.int32)
        new = pa.StringArray.from_buffers(len(ids), pa.py_buffer(new_offsets.tobytes()), pa.py_buffer(data[stay].tobytes()))

        a, b = parse_factors(text, column["places"][row], column["sources"][row], column["source_places"][row])
        spans = pa.StructArray.from_arrays(
            [pa.array(column["places"][row[a]], pa.int32()), pa.array(column["places"][row[b]] + window, pa.int32()),
             pa.array(column["sources"][row[a]])], ["start", "stop", "source"])
        span_offsets = np.searchsorted(text[a], np.arange(len(ids) + 1)).astype(np.int32)
        return pa.Table.from_arrays(
            [group["row"], pc.if_else(texts.is_null(), pa.scalar(None, pa.string()), new), pa.array(np.diff(first), pa.int64()),
             pa.array(per_text(gone, first), pa.int64()), pa.ListArray.from_arrays(pa.array(span_offsets), spans)],
            ["row", "new_text", "n_words", "n_removed", "spans"])
    return run


def remove_repeats(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", keep: list[str] | None = None,
                   window: int = WINDOW) -> DataFrame:
    """Cut from each text every passage of ``window`` words or more that a smaller id's text also holds.

    Returns the kept columns (None: all) with the shortened text in
    ``text_col``, ``n_words`` (before), ``n_removed`` and ``spans``: the factors
    removed, as first word, word after the last, and source id.  Words are
    compared unchanged; those that stay keep the blanks after them.  All
    look-ups use the texts as given, not what is left of them.  Texts under one
    id don't count as repeats of each other.  A null text stays null, and a row
    with a null id is neither cut nor a source.  Windows are compared by 64-bit
    hashes.
    """
    texts = docs.select(F.col(id_col).cast("long").alias("id"), F.col(text_col).alias("text"))
    size = texts.agg(F.sum(F.octet_length("text"))).first()[0] or 0
    shards, parts = size // SHARD_BYTES + 1, size // GROUP_BYTES + 1
    hits = (texts.dropna().mapInArrow(_block_seeds(shards, parts, window), _SEEDS)
            .groupBy("shard").applyInArrow(_search_shard(parts), _HITS))

    keep = [c for c in (docs.columns if keep is None else keep) if c.lower() != text_col.lower()]
    packed = docs.select(F.struct(F.lit(0).alias("_"), *[F.col(f"`{c}`") for c in keep]).alias("row"),
                         F.col(id_col).cast("long").alias("id"), F.col(text_col).alias("text"),
                         part_column(F.coalesce(F.col(id_col).cast("long"), F.xxhash64(text_col)), parts).alias("part"))
    added = _parse_datatype_string("new_text string, n_words long, n_removed long, "
                                   "spans array<struct<start: int, stop: int, source: bigint>>").fields
    schema = StructType([StructField("row", packed.schema["row"].dataType), *added])
    done = packed.groupBy("part").cogroup(hits.groupBy("part")).applyInArrow(_cut(window), schema)
    new = {"n_words", "n_removed", "spans"}
    order = [c for c in docs.columns if c == text_col or c in keep and c.lower() not in new]
    return done.select(*[F.col("new_text").alias(text_col) if c == text_col else F.col(f"row.`{c}`") for c in order],
                       "n_words", "n_removed", "spans")


def deduplicated_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Words removed from every document as repeats of earlier ones, and a digest of the words kept."""
    cut = remove_repeats(read_table(spark, data_dir, "documents"), keep=["doc_id"])
    words = F.regexp_replace(F.coalesce("text", F.lit("")), r"[\x20\x09-\x0D]+", " ")
    return cut.select("doc_id", "n_words", "n_removed", F.sha2(F.trim(words), 256).alias("kept_sha256"))
