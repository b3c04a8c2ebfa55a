"""Byte-level BPE encoding and decoding with the tokenizers library, from a file of ranked byte sequences.

A rank file lists byte sequences, most of them no valid text by themselves.
Each byte gets a printable character, so that the sequences become the
vocabulary of a ``tokenizers`` model, whose merges follow from the ranks.
Texts are encoded in Arrow batches, with the characters each token stands for;
decoding turns tokens back to bytes, so a character that was split over several
tokens is whole again.
"""

from __future__ import annotations

import base64
import os
import re
from array import array
from collections.abc import Callable, Iterator, Sequence
from hashlib import sha256
from itertools import accumulate, chain

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructField, StructType, _parse_datatype_string
from tokenizers import Regex, Tokenizer, models, pre_tokenizers

from statframe.llm.bpe import byte_characters
from statframe.llm.rows import map_text
from statframe.sources.tables import read_table

#: How vocabularies of this family cut a text; merges stay within a match.
SPLIT_PATTERN = r"'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"
#: A task forgets the pieces it has met when they have this many ids.
REMEMBERED_IDS = 4_000_000

# No match of the pattern holds a blank after another character, so a text may be cut there.
_CUTS = re.compile(r"(?<=\S)(?=[ \t\n\r])")


def read_ranks(path: str) -> dict[bytes, int]:
    """Byte sequences and their ranks from a file with one base64 sequence and its rank on each line."""
    with open(path, "rb") as file:
        return {base64.b64decode(token): int(rank) for token, rank in map(bytes.split, file)}


def build_tokenizer(ranks: dict[bytes, int], pattern: str = SPLIT_PATTERN) -> Tokenizer:
    """A tokenizer that repeatedly joins the two neighbours whose joint sequence has the lowest rank."""
    chars = byte_characters()
    spelled = {token: "".join(map(chars.__getitem__, token)) for token in ranks}
    merges = [(spelled[token[:cut]], spelled[token[cut:]])
              for token in sorted(ranks, key=ranks.__getitem__) for cut in range(1, len(token))
              if token[:cut] in ranks and token[cut:] in ranks]
    tokenizer = Tokenizer(models.BPE({spelled[token]: rank for token, rank in ranks.items()}, merges, ignore_merges=True))
    tokenizer.pre_tokenizer = pre_tokenizers.Sequence([
        pre_tokenizers.Split(Regex(pattern), "isolated"),
        pre_tokenizers.ByteLevel(add_prefix_space=False, use_regex=False)])
    return tokenizer


class Encoder:
    """Encodes texts a piece at a time, each different piece once while it is remembered."""

    def __init__(self, tokenizer: str, spans: bool) -> None:
        self.coder, self.spans = Tokenizer.from_str(tokenizer), spans
        self._forget()

    def _forget(self) -> None:
        self.known: dict[str, int] = {}
        self.sizes, self.ids, self.places = np.zeros(0, np.int64), np.zeros(0, np.int32), np.zeros((0, 2), np.int32)

    def _learn(self, new: list[str]) -> None:
        ids, sizes, places = array("i"), array("q"), array("i")
        for piece in new:
            coded = self.coder.encode(piece, add_special_tokens=False)
            sizes.append(len(coded))
            ids.extend(coded.ids)
            if self.spans:
                places.extend(chain.from_iterable(coded.offsets))
        self.known.update(zip(new, range(len(self.known), len(self.known) + len(new))))
        self.sizes = np.concatenate((self.sizes, np.array(sizes)))
        self.ids = np.concatenate((self.ids, np.array(ids)))
        self.places = np.concatenate((self.places, np.array(places).reshape(-1, 2)))

    def encode(self, texts: pa.Array) -> list[pa.Array]:
        """The ids of each text and, if asked, the first and last character of each token."""
        if len(self.ids) > REMEMBERED_IDS:
            self._forget()
        cut = [_CUTS.split(text or "") for text in texts.to_pylist()]
        self._learn(list(set().union(*cut) - self.known.keys()))
        pieces = np.fromiter(map(self.known.__getitem__, chain.from_iterable(cut)), np.int64, sum(map(len, cut)))
        size = self.sizes[pieces]
        after = np.cumsum(size)
        rows = np.repeat((np.cumsum(self.sizes) - self.sizes)[pieces] - after + size, size) + np.arange(size.sum())
        last = np.cumsum(np.fromiter(map(len, cut), np.int64, len(cut)))
        ends = pa.array(np.concatenate(([0], after[last - 1])), pa.int32())
        out = [pa.ListArray.from_arrays(ends, pa.array(self.ids[rows], pa.int32()))]
        if self.spans:
            before = [at for row in cut for at in accumulate(map(len, row[:-1]), initial=0)]
            places = self.places[rows] + np.repeat(np.array(before, np.int32), size)[:, None]
            out.append(pa.ListArray.from_arrays(ends, pa.StructArray.from_arrays(
                [pa.array(places[:, 0]), pa.array(places[:, 1])], ["start", "stop"])))
        return out


def encode_texts(docs: DataFrame, ranks: dict[bytes, int], text_col: str = "text", keep: Sequence[str] | None = None,
                 spans: bool = False) -> DataFrame:
    """The kept columns (None: all) with ``ids`` and, if asked, ``spans``.

    Special tokens are never used: their strings in a text are ordinary text.
    ``spans`` holds the characters that each token stands for (``stop`` is
    exclusive); tokens that share a character all name it.  A null or empty
    text has no ids, repeated rows give equal ids, and an output takes the
    place of a kept column of its name.
    """
    coder = build_tokenizer(ranks).to_str()
    outputs = "ids array<int>" + ", spans array<struct<start: int, stop: int>>" * spans
    return map_text(docs, text_col, keep, lambda: Encoder(coder, spans).encode, outputs)


def decoder(tokenizer: str) -> Callable[[pa.Array], pa.Array]:
    """A function that gives the bytes of each list of ids."""
    byte_of = {char: byte for byte, char in enumerate(byte_characters())}
    names = Tokenizer.from_str(tokenizer).get_vocab()
    tokens = [b""] * (max(names.values(), default=-1) + 2)  # the last entry serves ids that are not in the vocabulary
    for name, k in names.items():
        tokens[k] = bytes(map(byte_of.__getitem__, name))
    table = pa.array(tokens, pa.binary())

    def run(lists: pa.Array) -> pa.Array:
        ids = lists.flatten().to_numpy(zero_copy_only=False)
        known = (ids >= 0) & (ids < len(tokens) - 1)  # a null among the ids became NaN
        ids = np.where(known, ids, len(tokens) - 1).astype(np.int64)
        sizes = lists.value_lengths().fill_null(0).to_numpy(zero_copy_only=False)
        out, at = [], 0
        for size, row in zip(sizes.tolist(), lists.is_valid().to_pylist()):
            part = table.take(pa.array(ids[at:at + size]))
            first, last = np.frombuffer(part.buffers()[1], np.int32)[[0, size]] if size else (0, 0)
            out.append(part.buffers()[2].slice(int(first), int(last - first)).to_pybytes() if size else b"" if row else None)
            at += size
        return pa.array(out, pa.binary())

    return run


def decode_ids(rows: DataFrame, ranks: dict[bytes, int], ids_col: str = "ids") -> DataFrame:
    """All columns with ``decoded``, the bytes that the ids stand for.

    Bytes come back as they were, also where a list of ids starts or ends
    within a character; to read them as text use
    ``decode(decoded, 'UTF-8')``.  Null ids give null, an empty list gives no
    bytes, and an id that the vocabulary lacks stands for none.
    """
    coder = build_tokenizer(ranks).to_str()
    columns = [c for c in rows.columns if c.lower() != "decoded"]
    packed = rows.select(F.struct(*[F.col(f"`{c}`") for c in columns]).alias("row"), F.col(f"`{ids_col}`").alias("ids"))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        decode = decoder(coder)
        for batch in batches:
            for at in range(0, batch.num_rows, 256):
                part = batch.slice(at, 256)
                yield pa.RecordBatch.from_arrays([part.column("row"), decode(part.column("ids"))], ["row", "decoded"])

    kind = StructType([StructField("row", packed.schema["row"].dataType), *_parse_datatype_string("decoded binary").fields])
    return packed.mapInArrow(run, kind).select(*[F.col(f"row.`{c}`") for c in columns], "decoded")


def round_trip(tokenizer: str) -> Callable[[pa.Array], list[pa.Array]]:
    """A function that encodes texts and decodes them again: number of ids, digests of the ids and of the decoded bytes."""
    encode, decode = Encoder(tokenizer, spans=False).encode, decoder(tokenizer)

    def run(texts: pa.Array) -> list[pa.Array]:
        ids = encode(texts)[0]
        flat, ends = ids.values.to_numpy().astype("<u4"), ids.offsets.to_numpy()
        return [ids.value_lengths().cast(pa.int64()),
                pa.array([sha256(flat[a:b]).hexdigest() for a, b in zip(ends[:-1], ends[1:])], pa.string()),
                pa.array([sha256(text.as_buffer()).hexdigest() for text in decode(ids)], pa.string())]

    return run


def document_bytes_round_trip(spark: SparkSession, data_dir: str, folder: str | None = None) -> DataFrame:
    """Every document encoded to byte-level ids and decoded again, as counts and digests.

    ``ids_sha256`` is taken over the ids as little-endian unsigned 32-bit
    integers.  ``folder`` holds the rank file ``byte_bpe_50k.tiktoken``.
    """
    ranks = read_ranks(os.path.join(folder or os.environ["TOKENIZER_DIR"], "byte_bpe_50k.tiktoken"))
    coder = build_tokenizer(ranks).to_str()
    return map_text(read_table(spark, data_dir, "documents"), "text", ["doc_id"], lambda: round_trip(coder),
                    "n_tokens long, ids_sha256 string, decoded_sha256 string")
