"""Byte-pair merges on ragged numpy arrays, from a vocabulary file in the ``tokenizers`` JSON format."""

from __future__ import annotations

import json
from dataclasses import dataclass

import numpy as np

NO_RANK = np.int32(2**31 - 1)
_SPREAD = np.uint64(0x9E3779B97F4A7C15)


def byte_characters() -> list[str]:
    """The printable character that stands for each byte: itself where it prints, else one from U+0100 on."""
    plain = {*range(0x21, 0x7F), *range(0xA1, 0xAD), *range(0xAE, 0x100)}
    others = iter(range(0x100, 0x200))
    return [chr(b if b in plain else next(others)) for b in range(256)]


class PairRanks:
    """Looks up the ranks of many symbol pairs at once in an open-addressed table."""

    def __init__(self, left: np.ndarray, right: np.ndarray) -> None:
        keys = (left.astype(np.uint64) << np.uint64(32)) | right.astype(np.uint64)
        self.bits = max(4, int(np.ceil(np.log2(len(keys) * 4 + 1))))
        self.keys = np.full(1 << self.bits, 2**64 - 1, np.uint64)
        self.ranks = np.full(1 << self.bits, NO_RANK, np.int32)
        for rank, (key, slot) in enumerate(zip(keys.tolist(), self._slots(keys).tolist())):
            while self.ranks[slot] != NO_RANK and self.keys[slot] != key:
                slot = (slot + 1) & (len(self.keys) - 1)
            if self.ranks[slot] == NO_RANK:
                self.keys[slot], self.ranks[slot] = key, rank

    def _slots(self, keys: np.ndarray) -> np.ndarray:
        return ((keys * _SPREAD) >> np.uint64(64 - self.bits)).astype(np.int64)

    def find(self, left: np.ndarray, right: np.ndarray) -> np.ndarray:
        """The rank of each pair, NO_RANK where the pair never merges."""
        keys = (left.astype(np.uint64) << np.uint64(32)) | right.astype(np.uint64)
        slots = self._slots(keys)
        out = self.ranks[slots]
        todo = np.flatnonzero((self.keys[slots] != keys) & (out != NO_RANK))
        while len(todo):
            slot = (slots[todo] + 1) & (len(self.keys) - 1)
            slots[todo], out[todo] = slot, self.ranks[slot]
            todo = todo[(self.keys[slot] != keys[todo]) & (out[todo] != NO_RANK)]
        return out


@dataclass
class Vocabulary:
    """Merges and symbols of a byte-level BPE vocabulary."""

    tokens: list[str]
    left: np.ndarray
    right: np.ndarray
    made: np.ndarray
    byte_ids: np.ndarray
    last_byte_ids: np.ndarray
    special: dict[str, int]

    @classmethod
    def load(cls, path: str) -> Vocabulary:
        with open(path, encoding="utf-8") as file:
            spec = json.load(file)
        ids, end = spec["model"]["vocab"], spec["model"].get("end_of_word_suffix") or ""
        pairs = [tuple(m) if isinstance(m, list) else tuple(m.split(" ")) for m in spec["model"]["merges"]]
        special = {t["content"]: t["id"] for t in spec["added_tokens"]}
        tokens = [""] * (max([*ids.values(), *special.values()]) + 1)
        for token, k in {**ids, **special}.items():
            tokens[k] = token
        chars = byte_characters()
        return cls(tokens, np.array([ids[a] for a, _ in pairs], np.int64), np.array([ids[b] for _, b in pairs], np.int64),
                   np.array([ids[a + b] for a, b in pairs], np.int64), np.array([ids[c] for c in chars], np.int64),
                   np.array([ids[c + end] for c in chars], np.int64), special)


def merge_all(symbols: np.ndarray, lengths: np.ndarray, ranks: PairRanks,
              made: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Merge every sequence as far as it goes; returns the symbols left and their number per sequence.

    Each round finds the lowest-ranked pair of every unfinished sequence and
    merges all its occurrences, in all sequences at once.  Occurrences that
    overlap, as in a run of one symbol, merge from the left.
    """
    out_lengths = lengths.copy()
    done: list[tuple[np.ndarray, np.ndarray]] = []
    names = np.flatnonzero(lengths)
    lengths = lengths[names]
    while len(names):
        first = np.cumsum(lengths) - lengths
        rank = np.full(len(symbols), NO_RANK, np.int32)
        rank[:-1] = ranks.find(symbols[:-1], symbols[1:])
        rank[first + lengths - 1] = NO_RANK
        lowest = np.minimum.reduceat(rank, first)
        ended = lowest == NO_RANK
        if ended.any():
            rows = np.repeat(ended, lengths)
            done.append((np.repeat(names[ended], lengths[ended]), symbols[rows]))
            out_lengths[names[ended]] = lengths[ended]
            symbols, rank = symbols[~rows], rank[~rows]
            names, lengths, lowest = names[~ended], lengths[~ended], lowest[~ended]
            if not len(names):
                break
        hit = rank == np.repeat(lowest, lengths)
        at = np.flatnonzero(hit)
        new_run = np.concatenate(([True], at[1:] != at[:-1] + 1))
        run_start = at[new_run][np.cumsum(new_run) - 1]
        at = at[(at - run_start) % 2 == 0]
        symbols[at] = made[rank[at]]
        stay = np.ones(len(symbols), bool)
        stay[at + 1] = False
        lengths = np.add.reduceat(stay, np.cumsum(lengths) - lengths, dtype=np.int64)
        symbols = symbols[stay]
    if not done:
        return np.zeros(0, np.int64), out_lengths
    owner = np.concatenate([o for o, _ in done])
    return np.concatenate([s for _, s in done])[np.argsort(owner, kind="stable")], out_lengths


def merge_long(symbols: np.ndarray, sizes: np.ndarray, ranks: PairRanks, made: np.ndarray, piece: int = 64) -> np.ndarray:
    """The tokens of one very long sequence, merged as many short ones at once.

    ``sizes`` gives the symbols that each token stands for.  Pieces of fixed
    length are merged first; a token boundary in the middle of a piece is most
    likely one of the whole sequence, so the sequence is cut there and its parts
    are merged.  A token sequence is right if each two neighbours, merged by
    themselves, come out as they are.  Parts that meet in other tokens become
    one and are merged anew, up to the whole sequence if need be.
    """
    def merged(starts: np.ndarray, stops: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        counts = stops - starts
        at = np.arange(counts.sum()) + np.repeat(starts - np.cumsum(counts) + counts, counts)
        return merge_all(symbols[at], counts, ranks, made)

    n = len(symbols)
    starts = np.arange(0, n, piece)
    tokens, counts = merged(starts, np.append(starts[1:], n))
    middle = np.cumsum(counts) - counts + counts // 2
    cuts = np.unique(np.concatenate(([0], (np.cumsum(sizes[tokens]) - sizes[tokens])[middle], [n])))
    tokens, counts = merged(cuts[:-1], cuts[1:])
    parts = np.split(tokens, np.cumsum(counts)[:-1])
    while len(parts) > 1:
        left, right = np.array([p[-1] for p in parts[:-1]]), np.array([p[0] for p in parts[1:]])
        met, counts = merged(cuts[1:-1] - sizes[left], cuts[1:-1] + sizes[right])
        first = np.cumsum(counts) - counts
        holds = (counts == 2) & (met[first] == left) & (met[np.minimum(first + 1, len(met) - 1)] == right)
        if holds.all():
            break
        stay = np.concatenate(([True], holds, [True]))
        sources = np.flatnonzero(stay)  # each new part starts at the old part of this number
        cuts, joined = cuts[stay], np.diff(sources) > 1
        parts = [parts[k] for k in sources[:-1]]
        tokens, counts = merged(cuts[:-1][joined], cuts[1:][joined])
        for k, part in zip(np.flatnonzero(joined), np.split(tokens, np.cumsum(counts)[:-1])):
            parts[k] = part
    return np.concatenate(parts)
