"""Token counts of whole texts by rank-synchronous merging.

A text falls into pre-tokens (words with their leading space, numbers, marks,
blanks), and merges never cross them.  A task collects the pre-tokens it has
not met before as one ragged array, merges them all together, each by its own
lowest-ranked pair per round, and counts the symbols that survive.  A very long
pre-token, as in texts written without blanks, is merged in parts.
"""

from __future__ import annotations

import os
from collections.abc import Callable, Sequence

import numpy as np
import pyarrow as pa
import regex
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from statframe.llm.bpe import PairRanks, Vocabulary, merge_all, merge_long
from statframe.llm.rows import map_text
from statframe.sources.tables import read_table

#: How byte-level vocabularies of this family cut a text before merging.
PRE_TOKENS = (r"'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\p{White_Space}\p{L}\p{N}]+"
              r"|\p{White_Space}+(?!\P{White_Space})|\p{White_Space}+")
#: A task forgets its pre-tokens when it holds this many.
CACHE_SIZE = 1_000_000
#: Pre-tokens of more bytes than this are merged in parts, and not remembered beyond their batch.
LONG = 2_048


def counter(words: Vocabulary) -> Callable[[pa.Array], list[pa.Array]]:
    """A function that counts the tokens of each text."""
    ranks = PairRanks(words.left, words.right)
    sizes = np.fromiter(map(len, words.tokens), np.int64, len(words.tokens))
    find = regex.compile(PRE_TOKENS).findall
    special = regex.compile("|".join(map(regex.escape, sorted(words.special, key=len, reverse=True))) or r"(?!)")
    known: dict[str, int] = {}

    def learn(new: list[str]) -> list[str]:
        """Count the tokens of new pre-tokens; returns the very long ones."""
        if len(known) > CACHE_SIZE:
            known.clear()
        raw = [p.encode() for p in new]
        for k in [k for k, word in enumerate(raw) if len(word) > LONG]:
            symbols = words.byte_ids[np.frombuffer(raw[k], np.uint8)]
            known[new[k]] = len(merge_long(symbols, sizes, ranks, words.made))
        long = [p for p, word in zip(new, raw) if len(word) > LONG]
        new, raw = [p for p, word in zip(new, raw) if len(word) <= LONG], [word for word in raw if len(word) <= LONG]
        lengths = np.fromiter(map(len, raw), np.int64, len(raw))
        symbols = words.byte_ids[np.frombuffer(b"".join(raw), np.uint8)]
        known.update(zip(new, merge_all(symbols, lengths, ranks, words.made)[1].tolist()))
        return long

    def count(texts: pa.Array) -> list[pa.Array]:
        counts = []
        rows = [text or "" for text in texts.to_pylist()]
        for at in range(0, len(rows), 512):
            cut = []
            for text in rows[at:at + 512]:
                parts = special.split(text)
                found = find(parts[0])
                for part in parts[1:]:
                    found += find(part)
                cut.append((len(parts) - 1, found))
            every, long = set().union(*(found for _, found in cut)), []
            if len(known) > CACHE_SIZE or not every <= known.keys():
                long = learn(list(every if len(known) > CACHE_SIZE else every - known.keys()))
            counts += [marks + sum(map(known.__getitem__, found)) for marks, found in cut]
            for word in long:
                del known[word]
        return [pa.array(counts, pa.int64())]

    return count


def count_tokens(docs: DataFrame, vocabulary: str, text_col: str = "text",
                 keep: Sequence[str] | None = None) -> DataFrame:
    """The kept columns (None: all) with ``n_tokens``, the tokens of each whole text.

    ``vocabulary`` is the path of a byte-level BPE file on the driver.  Special
    strings inside a text count as one token each.  A null or empty text has none.
    """
    words = Vocabulary.load(vocabulary)
    return map_text(docs, text_col, keep, lambda: counter(words), "n_tokens long")


def document_tokens(spark: SparkSession, data_dir: str, folder: str | None = None, limit: int = 512) -> DataFrame:
    """Bytes and tokens of every document, and whether it exceeds a context of ``limit`` tokens."""
    docs = read_table(spark, data_dir, "documents").select(
        "doc_id", "text", F.coalesce(F.octet_length("text"), F.lit(0)).cast("long").alias("n_bytes"))
    path = os.path.join(folder or os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")
    counted = count_tokens(docs, path, keep=["doc_id", "n_bytes"])
    return counted.withColumn("over_limit", F.col("n_tokens") > limit)
