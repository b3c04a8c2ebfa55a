"""BPE encoding and decoding by forced boundaries.

A byte pair that occurs inside no vocabulary token can never be merged across,
so every token sequence has a cut there.  Words are split at such pairs, the
fragments are encoded independently and their ids are put together again.
Whole words that a task has met before are looked up.
"""

from __future__ import annotations

import os
import unicodedata
from collections.abc import Callable, Sequence
from itertools import chain

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import regex
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from statframe.llm.bpe import PairRanks, Vocabulary, merge_all
from statframe.llm.rows import map_text
from statframe.sources.tables import read_table

#: What a word-level vocabulary of this family merges within: contractions, letters, one digit, marks.
PRE_TOKENS = r"'s|'t|'re|'ve|'m|'ll|'d|\p{L}+|\p{N}|[^\p{White_Space}\p{L}\p{N}]+"
#: A task forgets its words when it holds this many.
CACHE_SIZE = 1_000_000


def joined_bytes(words: Vocabulary) -> tuple[np.ndarray, np.ndarray]:
    """Byte pairs that occur inside some token; the second table holds those that end a word.

    Every pair inside a token is where one of its merges joined two parts, so
    the merges name them all.
    """
    first, last, ending = {}, {}, set()
    for byte, (inner, final) in enumerate(zip(words.byte_ids.tolist(), words.last_byte_ids.tolist())):
        first[inner] = last[inner] = first[final] = last[final] = byte
        ending.add(final)
    inside, at_end = np.zeros((256, 256), bool), np.zeros((256, 256), bool)
    for a, b, new in zip(words.left.tolist(), words.right.tolist(), words.made.tolist()):
        (at_end if b in ending else inside)[last[a], first[b]] = True
        first[new], last[new] = first[a], last[b]
    return inside, at_end


class Encoder:
    """Encodes texts to token ids, remembering words."""

    def __init__(self, words: Vocabulary) -> None:
        self.words, self.ranks = words, PairRanks(words.left, words.right)
        self.inside, self.at_end = joined_bytes(words)
        self.find = regex.compile(PRE_TOKENS).findall
        marks = "|".join(map(regex.escape, sorted(words.special, key=len, reverse=True)))
        self.special = regex.compile(f"({marks})" if marks else r"((?!))")
        self._forget()

    def _forget(self) -> None:
        self.known: dict[bytes, int] = {}
        self.ids, self.sizes = [np.zeros(0, np.int64)], [np.zeros(0, np.int64)]
        for text, k in self.words.special.items():
            self.known[b"\n" + text.encode()] = len(self.known)
            self.ids.append(np.array([k]))
            self.sizes.append(np.array([1]))

    def split(self, text: str) -> list[bytes]:
        """Words of a text, normalised; a special string stands alone, marked by a leading newline."""
        out = []
        for k, part in enumerate(self.special.split(text)):
            if k % 2:
                out.append(b"\n" + part.encode())
            else:
                part = unicodedata.normalize("NFC", part).replace("Σ", "σ").lower()
                out += part.encode().split()
        return out

    def learn(self, new: list[bytes]) -> None:
        """Encode words not met before, all their fragments together."""
        cut = [[word] if (text := word.decode()).isalpha() else [p.encode() for p in self.find(text)] for word in new]
        raw = [p for parts in cut for p in parts]
        data = np.frombuffer(b"".join(raw), np.uint8)
        ends = np.cumsum(np.fromiter(map(len, raw), np.int64, len(raw)))
        symbols = self.words.byte_ids[data]
        symbols[ends - 1] = self.words.last_byte_ids[data[ends - 1]]
        final = np.zeros(len(data), bool)
        final[ends - 1] = True
        forced = final.copy()
        forced[:-1] |= ~np.where(final[1:], self.at_end[data[:-1], data[1:]], self.inside[data[:-1], data[1:]])
        stops = np.flatnonzero(forced) + 1
        ids, counts = merge_all(symbols, np.diff(stops, prepend=0), self.ranks, self.words.made)
        total = np.concatenate(([0], np.cumsum(counts)))[np.searchsorted(stops, np.concatenate(([0], ends)), "right")]
        pieces = np.concatenate(([0], np.cumsum(np.fromiter(map(len, cut), np.int64, len(cut)))))
        self.known.update(zip(new, range(len(self.known), len(self.known) + len(new))))
        self.ids.append(ids)
        self.sizes.append(np.diff(total[pieces]))

    def encode(self, texts: list[str]) -> tuple[np.ndarray, np.ndarray]:
        """Ids of all texts in one array, and the number of ids of each text."""
        if len(self.known) > CACHE_SIZE:
            self._forget()
        cut = [self.split(text) for text in texts]
        new = set().union(*cut) - self.known.keys() if cut else ()
        if new:
            self.learn(list(new))
        self.ids, self.sizes = [np.concatenate(self.ids)], [np.concatenate(self.sizes)]
        ids, sizes = self.ids[0], self.sizes[0]
        row = np.fromiter(map(self.known.__getitem__, chain.from_iterable(cut)), np.int64, sum(map(len, cut)))
        size = sizes[row]
        within = np.arange(size.sum()) - np.repeat(np.cumsum(size) - size, size)
        first = np.concatenate(([0], np.cumsum(size)))
        ends = np.cumsum(np.fromiter(map(len, cut), np.int64, len(cut)))
        return (ids[np.repeat((np.cumsum(sizes) - sizes)[row], size) + within],
                np.diff(first[np.concatenate(([0], ends))]))


def encoder(words: Vocabulary, decode: bool) -> Callable[[pa.Array], list[pa.Array]]:
    """A function that gives the ids of each text and, if asked, the text decoded from them."""
    coder, tokens = Encoder(words), pa.array(words.tokens, pa.string())

    def run(texts: pa.Array) -> list[pa.Array]:
        ids, sizes = coder.encode([text or "" for text in texts.to_pylist()])
        offsets = np.concatenate(([0], np.cumsum(sizes)))
        out = [pa.ListArray.from_arrays(pa.array(offsets, pa.int32()), pa.array(ids, pa.int32()))]
        if decode:
            listed = pa.ListArray.from_arrays(pa.array(offsets, pa.int32()), tokens.take(pa.array(ids)))
            out.append(pc.binary_join(listed, " "))
        return out

    return run


def encode_texts(docs: DataFrame, vocabulary: str, text_col: str = "text", keep: Sequence[str] | None = None,
                 decode: bool = False) -> DataFrame:
    """The kept columns (None: all) with ``ids`` and, if asked, ``decoded``.

    ``vocabulary`` is the path of a BPE file with word ends, on the driver.
    Texts are normalised (NFC, lower case) and blanks are dropped, as that
    vocabulary expects; ``decoded`` joins the tokens with single spaces.  A null
    or empty text has no ids and decodes to an empty text.
    """
    words = Vocabulary.load(vocabulary)
    outputs = "ids array<int>" + ", decoded string" * decode
    return map_text(docs, text_col, keep, lambda: encoder(words, decode), outputs)


def vocabulary_path(folder: str | None = None) -> str:
    return os.path.join(folder or os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")


def document_round_trip(spark: SparkSession, data_dir: str, folder: str | None = None) -> DataFrame:
    """Every document encoded and decoded again, as counts and digests of its ids and decoded text."""
    coded = encode_texts(read_table(spark, data_dir, "documents"), vocabulary_path(folder), keep=["doc_id"], decode=True)
    return coded.select(
        "doc_id", F.size("ids").cast("long").alias("n_tokens"),
        F.sha2(F.array_join(F.col("ids").cast("array<string>"), " "), 256).alias("ids_sha256"),
        F.sha2("decoded", 256).alias("decoded_sha256"))
