"""Language-model scoring by masked pseudo-likelihood.

Every word is predicted from its neighbours on both sides, and the logarithms of
the probabilities add up to a document's score.  A word's probability is that of
its class among the neighbours, from a small network, times its share of all
words of that class in the corpus.  The most frequent words are classes of their
own; all others fall into classes by how common they are and how they are written.

All documents contribute to the model.  Spark counts every word of the corpus in
a table that grows with it.  Executors hold the most frequent words in memory;
the counts of all others are joined to the texts.  Words masked in the texts are
dealt into training groups by a hash of their text; each group trains the network,
and the weights are averaged.  Scores therefore do not depend on how the documents
are stored.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator, Sequence
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from statframe.llm.rows import map_text
from statframe.llm.words import hash_words, mix, per_text, pieces, split_words, text_bytes
from statframe.session import ensure_checkpoint_dir
from statframe.sources.tables import read_table

#: Word classes, and how many of them are single words; one class marks what lies outside a text.
CLASSES, SINGLE = 128, 91
EDGE = CLASSES - 1
#: Most frequent words, which executors hold in memory; the others' counts are joined.
KNOWN_WORDS = 50_000
#: Neighbours on each side that a word is predicted from, and units of the network's hidden layer.
SIDE, HIDDEN = 3, 32
#: In training, one word in MASKED is predicted, in batches, with at least STEPS steps in each group.
MASKED, BATCH, STEPS = 6, 512, 300
#: Words of the corpus for each training group.
GROUP_WORDS = 1_000_000

_NEAR = [k for k in range(-SIDE, SIDE + 1) if k]
_SHAPES = ((len(_NEAR) * CLASSES, HIDDEN), (HIDDEN,), (HIDDEN, CLASSES), (CLASSES,))
_CUTS = np.cumsum([np.prod(shape) for shape in _SHAPES])
#: Fractions are summed as whole multiples of 1 / UNIT, so that the order of the rows does not matter.
UNIT = 1 << 16

_CAPITAL, _DIGIT, _MARK = (np.isin(np.arange(256), list(chars)) for chars in (
    b"ABCDEFGHIJKLMNOPQRSTUVWXYZ", b"0123456789", b"#*$%&|<>@/\\_=+~^{}[]!"))


@dataclass
class Known:
    """The most frequent words: sorted hashes, and the rank by frequency and the count of each."""

    words: np.ndarray
    ranks: np.ndarray
    counts: np.ndarray

    def classes(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
        """Hash, class and count (0 if not known) of each word of the texts, and each text's first word."""
        data, offsets = text_bytes(texts)
        starts, ends, first = split_words(data, offsets)
        hashes, size = hash_words(data, starts, ends), ends - starts
        rank, count = np.full(len(hashes), KNOWN_WORDS), np.zeros(len(hashes), np.int64)
        if len(self.words):
            at = np.minimum(np.searchsorted(self.words, hashes), len(self.words) - 1)
            found = self.words[at] == hashes
            rank, count = np.where(found, self.ranks[at], rank), np.where(found, self.counts[at], count)
        bounds = np.concatenate((starts, [len(data)]))
        capitals, digits, marks = (per_text(kind[data], bounds) for kind in (_CAPITAL, _DIGIT, _MARK))
        shape = np.select([marks > 0, digits > 0, capitals > 1, size > 16, size > 8], [1, 2, 3, 4, 5], 0)
        common = np.digitize(rank, (500, 2500, 10_000, KNOWN_WORDS))
        return hashes, np.where(rank < SINGLE, rank, SINGLE + common * 6 + shape).astype(np.uint8), count, first


class Network:
    """Predicts a word's class from those of its neighbours; ``flat`` holds all weights."""

    def __init__(self, flat: np.ndarray) -> None:
        self.flat = flat
        self.near, self.near_bias, self.out, self.out_bias = (
            part.reshape(shape) for part, shape in zip(np.split(flat, _CUTS[:-1]), _SHAPES))

    def forward(self, near: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Hidden layer and log-probabilities of all classes; ``near`` has a row per neighbour."""
        hidden = self.near_bias + self.near[near[0]]
        for k, classes in enumerate(near[1:], 1):
            hidden += self.near[classes + k * CLASSES]
        np.tanh(hidden, out=hidden)
        logs = hidden @ self.out
        logs += self.out_bias
        logs -= logs.max(1, keepdims=True)
        logs -= np.log(np.exp(logs).sum(1, keepdims=True))
        return hidden, logs

    def log_probs(self, classes: np.ndarray, first: np.ndarray) -> np.ndarray:
        """Log-probability of each word's class among its neighbours."""
        out, (padded, spot) = np.zeros(len(classes)), _pad(classes, first)
        for at in range(0, len(classes), 4096):
            part = slice(at, at + 4096)
            _, logs = self.forward(_neighbours(padded, spot[part]))
            out[part] = logs[np.arange(len(logs)), classes[part]]
        return out

    def train(self, near: np.ndarray, own: np.ndarray) -> None:
        """Fit the weights with Adam; each column of ``near`` has the neighbours of one word of class ``own``."""
        random, size = np.random.default_rng(5), min(BATCH, len(own))
        steps = max(STEPS, len(own) // size)
        mean, spread, slope = (Network(np.zeros_like(self.flat)) for _ in range(3))
        for step in range(steps):
            at = step % (len(own) // size) * size
            if at == 0:
                order = random.permutation(len(own))
            some = order[at:at + size]
            hidden, logs = self.forward(near[:, some])
            error = np.exp(logs)
            error[np.arange(size), own[some]] -= 1
            error /= size
            back = (error @ self.out.T) * (1 - hidden * hidden)
            marks = np.zeros((size, len(self.near)), np.float32)
            for k, classes in enumerate(near[:, some]):
                marks[np.arange(size), classes + k * CLASSES] = 1
            slope.near[:], slope.near_bias[:] = marks.T @ back, back.sum(0)
            slope.out[:], slope.out_bias[:] = hidden.T @ error, error.sum(0)
            mean.flat += 0.1 * (slope.flat - mean.flat)
            spread.flat += 0.01 * (slope.flat**2 - spread.flat)
            pace = 0.01 * (1 - step / steps) / (1 - 0.9**(step + 1))
            self.flat -= pace * mean.flat / (np.sqrt(spread.flat / (1 - 0.99**(step + 1))) + 1e-8)


@dataclass
class Model:
    """Counts of all words (``word``, ``n``), the known ones, words in each class, and the network."""

    counts: DataFrame
    known: Known
    totals: np.ndarray
    network: Network


def _pad(classes: np.ndarray, first: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The classes with SIDE times EDGE around each text, and where each word stands among them."""
    text = np.repeat(np.arange(1, len(first)), np.diff(first))
    spot = np.arange(len(classes)) + SIDE * text
    padded = np.full(len(classes) + SIDE * len(first), EDGE, np.int64)
    padded[spot] = classes
    return padded, spot


def _neighbours(padded: np.ndarray, spot: np.ndarray) -> np.ndarray:
    return np.stack([padded[spot + k] for k in _NEAR])


def word_counts(docs: DataFrame, text_col: str = "text") -> DataFrame:
    """Occurrences of each word (by hash) in all texts."""
    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for piece in pieces(batches, "text"):
            data, offsets = text_bytes(piece.column("text"))
            starts, ends, _ = split_words(data, offsets)
            words, n = np.unique(hash_words(data, starts, ends), return_counts=True)
            yield pa.RecordBatch.from_arrays([pa.array(words.view(np.int64)), pa.array(n)], ["word", "n"])

    texts = docs.select(F.col(text_col).cast("string").alias("text"))
    return texts.mapInArrow(count, "word long, n long").groupBy("word").agg(F.sum("n").alias("n"))


def most_frequent(counts: DataFrame) -> Known:
    """The most frequent words, KNOWN_WORDS at most; of words equally frequent, all or none."""
    sizes = counts.groupBy("n").count().toPandas().sort_values("n", ascending=False)
    fits = sizes["n"][sizes["count"].cumsum() <= KNOWN_WORDS]
    top = counts.where(F.col("n") >= (int(fits.min()) if len(fits) else 1 << 62)).toPandas()
    top = top.sort_values(["n", "word"], ascending=[False, True])
    words = top["word"].to_numpy(np.int64).view(np.uint64)
    order = np.argsort(words)
    return Known(words[order], order, top["n"].to_numpy(np.int64)[order])


def _masked_words(known: Known) -> Callable[[Iterator[pa.RecordBatch]], Iterator[pa.RecordBatch]]:
    """For each text, its key and the classes of its masked words and their neighbours; then, without a key, class totals."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        totals = np.zeros(CLASSES, np.int64)
        for piece in pieces(batches, "text"):
            hashes, classes, _, first = known.classes(piece.column("text"))
            totals += np.bincount(classes, minlength=CLASSES)
            place = np.arange(len(hashes)) - np.repeat(first[:-1], np.diff(first))
            masked = mix(hashes + place.astype(np.uint64)) % np.uint64(MASKED) == 0
            padded, spot = _pad(classes, first)
            rows = np.vstack((_neighbours(padded, spot[masked]), classes[masked])).T.astype(np.uint8)
            ends = np.concatenate(([0], np.cumsum(masked)))[first]
            yield pa.RecordBatch.from_arrays(
                [piece.column("key"), pa.array([rows[a:b].tobytes() for a, b in zip(ends[:-1], ends[1:])], pa.binary())],
                ["key", "words"])
        yield pa.RecordBatch.from_arrays([pa.array([None], pa.int64()), pa.array([totals.tobytes()])], ["key", "words"])
    return run


def _add_totals(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    total = np.zeros(CLASSES, np.int64)
    for batch in batches:
        for words in batch.column("words"):
            total += np.frombuffer(words.as_buffer(), np.int64)
    yield pa.RecordBatch.from_arrays([pa.array(np.arange(CLASSES)), pa.array(total)], ["place", "value"])


def _sums(values: DataFrame, size: int) -> np.ndarray:
    """Sum of ``value`` at each of ``size`` places."""
    found, out = values.groupBy("place").agg(F.sum("value").alias("value")).toPandas(), np.zeros(size)
    out[found["place"].to_numpy(np.int64)] = found["value"].to_numpy()
    return out


def _train_group(totals: np.ndarray) -> Callable[[pa.Table], pa.Table]:
    """Weights trained on one group's masked words, times their number; then that number."""
    def run(group: pa.Table) -> pa.Table:
        group = group.sort_by([("key", "ascending"), ("words", "ascending")])
        rows = np.concatenate([np.tile(np.frombuffer(words.as_buffer(), np.uint8), times) for words, times in
                               zip(group.column("words"), group.column("times").to_pylist())]).reshape(-1, len(_NEAR) + 1)
        network = Network(np.random.default_rng(5).normal(0, 0.1, _CUTS[-1]).astype(np.float32))
        network.out_bias[:] = np.log((totals + 0.1) / totals.sum())
        network.train(rows[:, :-1].T.astype(np.int64), rows[:, -1])
        weights = np.rint(network.flat.astype(np.float64) * len(rows) * UNIT).astype(np.int64)
        values = np.concatenate((weights, [len(rows)]))
        return pa.table({"place": np.arange(len(values)), "value": values})
    return run


def fit(docs: DataFrame, text_col: str = "text") -> Model:
    """Count all words of the texts and train the network on them.

    Copies of a text are spread evenly over the training groups.
    """
    ensure_checkpoint_dir(docs.sparkSession)
    counts = word_counts(docs, text_col).checkpoint()
    known = most_frequent(counts)
    groups = int((counts.agg(F.sum("n")).first()[0] or 0) // GROUP_WORDS + 1)
    texts = docs.select(F.xxhash64(F.col(text_col).cast("string")).alias("key"), F.col(text_col).cast("string").alias("text"))
    masked = texts.mapInArrow(_masked_words(known), "key long, words binary").checkpoint()
    totals = _sums(masked.where("key IS NULL").mapInArrow(_add_totals, "place long, value long"), CLASSES)
    copies = masked.where("key IS NOT NULL AND length(words) > 0").groupBy("key", "words").agg(F.count("*").alias("n"))
    copy = F.explode(F.sequence(F.lit(0), F.least(F.col("n"), F.lit(groups)).cast("int") - 1))
    dealt = copies.select("key", "words", "n", copy.alias("copy")).select(
        "key", "words", ((F.pmod("key", F.lit(groups)) + F.col("copy")) % groups).alias("group"),
        (F.floor(F.col("n") / groups) + (F.col("copy") < F.col("n") % groups).cast("int")).cast("long").alias("times"))
    trained = dealt.groupBy("group").applyInArrow(_train_group(totals), "place long, value long")
    weights, n = np.split(_sums(trained, _CUTS[-1] + 1), [_CUTS[-1]])
    return Model(counts, known, totals, Network((weights / max(n[0], 1) / UNIT).astype(np.float32)))


def score(docs: DataFrame, model: Model, text_col: str = "text", keep: Sequence[str] | None = None) -> DataFrame:
    """The kept columns (None: all) with ``n_words``, ``log_prob`` (the sum) and ``mean_log_prob``.

    A word that the model's corpus lacks counts as if it stood there once.  A null
    or empty text has no words, the sum 0 and a null mean.  Repeated rows get equal
    scores.
    """
    ensure_checkpoint_dir(docs.sparkSession)
    table = docs.sparkSession.sparkContext.broadcast((model.known, np.log(model.totals + 1), model.network.flat))

    def work() -> Callable[[pa.Array], list[pa.Array]]:
        known, totals, flat = table.value
        network = Network(flat)

        def run(texts: pa.Array) -> list[pa.Array]:
            hashes, classes, count, first = known.classes(texts)
            logs = network.log_probs(classes, first) + np.log(np.maximum(count, 1)) - totals[classes]
            sums = per_text(np.rint(logs * UNIT).astype(np.int64), first)
            rare = count == 0
            ends = np.concatenate(([0], np.cumsum(per_text(rare, first)))).astype(np.int32)
            return [pa.array(np.diff(first), pa.int64()), pa.array(sums),
                    pa.ListArray.from_arrays(pa.array(ends), pa.array(hashes[rare].view(np.int64)))]
        return run

    keep = list(docs.columns if keep is None else keep)
    rows = docs.select(F.struct(F.lit(0).alias("_"), *[F.col(f"`{c}`") for c in keep]).alias("row"),
                       F.col(f"`{text_col}`").alias("text"))
    scored = map_text(rows, "text", ["row"], work, "n_words long, known long, rare array<long>")
    scored = scored.withColumn("at", F.monotonically_increasing_id()).checkpoint()  # fixes the numbers
    logs = F.round(F.log(F.coalesce("n", F.lit(1))) * UNIT).cast("long")
    rare = (scored.select("at", F.explode("rare").alias("word")).join(model.counts, "word", "left")
            .groupBy("at").agg(F.sum(logs).alias("more")))
    total = (F.col("known") + F.coalesce("more", F.lit(0))) / UNIT
    new = {"n_words": F.col("n_words"), "log_prob": total, "mean_log_prob": F.when(F.col("n_words") > 0, total / F.col("n_words"))}
    return scored.drop("rare").join(rare, "at", "left").select(
        *[F.col(f"row.`{c}`") for c in keep if c.lower() not in new], *[c.alias(name) for name, c in new.items()])


def score_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Pseudo-log-likelihood of every document under a model of the whole table."""
    docs = read_table(spark, data_dir, "documents")
    return score(docs, fit(docs), keep=["doc_id"])
