"""Vectorised word splitting and hashing over Arrow text columns.

Texts stay in their UTF-8 buffers; words are (start, end) byte offsets and
64-bit hashes, so a batch of documents is handled by a few numpy passes.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

#: Bytes of text handled at once; numpy temporaries take about ten times as much.
PIECE_BYTES = 8 << 20

#: True for the bytes that separate words: space, tab, newline, vertical tab, form feed, return.
BLANK = np.zeros(256, bool)
BLANK[[0x20, *range(0x09, 0x0E)]] = True

#: Maps the bytes A-Z to a-z and leaves all others.
LOWER = np.arange(256, dtype=np.uint8)
LOWER[65:91] += 32

_ODD = np.uint64(0x9E3779B97F4A7C15)
_MIX1, _MIX2 = np.uint64(0xBF58476D1CE4E5B9), np.uint64(0x94D049BB133111EB)


def mix(x: np.ndarray) -> np.ndarray:
    """Scramble 64-bit values so that every output bit depends on every input bit."""
    x = (x ^ (x >> np.uint64(30))) * _MIX1
    x = (x ^ (x >> np.uint64(27))) * _MIX2
    return x ^ (x >> np.uint64(31))


def text_bytes(column: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """All bytes of a text column and its row offsets; a null counts as empty."""
    if isinstance(column, pa.ChunkedArray):
        column = column.combine_chunks()
        if isinstance(column, pa.ChunkedArray):
            column = pa.concat_arrays(column.chunks) if column.num_chunks else pa.array([], pa.string())
    column = pc.fill_null(column.cast(pa.large_binary()), b"")
    _, at, data = column.buffers()
    if len(column) == 0 or data is None:
        return np.zeros(0, np.uint8), np.zeros(len(column) + 1, np.int64)
    offsets = np.frombuffer(at, np.int64)[column.offset:column.offset + len(column) + 1]
    return np.frombuffer(data, np.uint8)[offsets[0]:offsets[-1]], offsets - offsets[0]


def pieces(batches: Iterator[pa.RecordBatch], text: str) -> Iterator[pa.RecordBatch]:
    """Cut batches into runs of rows with about PIECE_BYTES of text; a longer text stands alone."""
    for batch in batches:
        if not batch.num_rows:
            continue
        ends = np.cumsum(pc.fill_null(pc.binary_length(batch.column(text)), 0).to_numpy(zero_copy_only=False))
        at = 0
        while at < batch.num_rows:
            before = ends[at - 1] if at else 0
            to = max(at + 1, int(np.searchsorted(ends, before + PIECE_BYTES, "right")))
            yield batch.slice(at, to - at)
            at = to


def split_words(data: np.ndarray, offsets: np.ndarray,
                separator: np.ndarray = BLANK) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Start and end of each word, and each text's first word (one more entry than texts)."""
    inside = ~separator[data]
    if not len(inside):
        return np.zeros(0, np.int64), np.zeros(0, np.int64), np.zeros(len(offsets), np.int64)
    before = np.concatenate(([False], inside[:-1]))
    before[offsets[offsets < len(data)]] = False
    after = np.concatenate((inside[1:], [False]))
    after[offsets[offsets > 0] - 1] = False
    starts = np.flatnonzero(inside & ~before)
    return starts, np.flatnonzero(inside & ~after) + 1, np.searchsorted(starts, offsets)


def hash_words(data: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """A 64-bit hash of each word's bytes, read eight at a time."""
    padded = np.concatenate((data, np.zeros(8, np.uint8)))
    eights = np.lib.stride_tricks.as_strided(padded, (len(data) + 1, 8), (1, 1))
    left = ends - starts
    out = left.astype(np.uint64) * _ODD
    todo, at = np.arange(len(starts)), starts
    while len(todo):
        part = eights[at].view("<u8").ravel()
        short = left < 8
        part[short] &= (np.uint64(1) << (left[short].astype(np.uint64) << np.uint64(3))) - np.uint64(1)
        out[todo] = mix(out[todo] ^ part) + _ODD
        more = left > 8
        todo, at, left = todo[more], at[more] + 8, left[more] - 8
    return out


def window_hashes(words: np.ndarray, first: np.ndarray, size: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Hash, text index and first word (within the batch) of each run of ``size`` words in one text."""
    counts = np.maximum(np.diff(first) - size + 1, 0)
    text = np.repeat(np.arange(len(counts)), counts)
    if not len(text):
        return np.zeros(0, np.uint64), text, text
    rolled = np.zeros(len(words) - size + 1, np.uint64)
    for k in range(size):
        rolled = rolled * _ODD + words[k:k + len(rolled)]
    start = np.arange(len(text)) - np.repeat(np.cumsum(counts) - counts, counts) + np.repeat(first[:-1], counts)
    return mix(rolled[start]), text, start


def covered(starts: np.ndarray, size: int | np.ndarray, total: int) -> np.ndarray:
    """Which of ``total`` words lie in one of the runs that begin at ``starts``."""
    step = np.bincount(starts, minlength=total + 1) - np.bincount(starts + size, minlength=total + 1)
    return np.cumsum(step[:total]) > 0


def per_text(flags: np.ndarray, offsets: np.ndarray) -> np.ndarray:
    """Sum of ``flags`` over each text, given the offsets of the texts."""
    total = np.concatenate(([0], np.cumsum(flags, dtype=np.int64)))
    return total[offsets[1:]] - total[offsets[:-1]]
