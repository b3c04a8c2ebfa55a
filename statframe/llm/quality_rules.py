"""Quality filter: fixed base rules, then a decision list learned from labelled documents.

Statistics of each text come from numpy passes over Arrow batches.  Sequential
covering then learns rules for poor text on the driver: it grows a conjunction
of thresholds on two thirds of a bounded labelled sample, prunes it on the
rest, removes what it covers and starts again.  The rules become one ordered
Spark conditional expression, which judges every document inside the JVM.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from statframe.llm.rows import map_text
from statframe.llm.words import BLANK, covered, hash_words, mix, per_text, split_words, text_bytes, window_hashes
from statframe.sources.tables import read_table

STATISTICS = ("n_words long, word_chars long, n_symbols long, n_dup_lines long, n_repeat_words long, "
              "n_capitals long, n_digits long, n_marks long")

#: At most about this many labelled documents are used to learn the rules.
MAX_LABELLED = 20_000

_SYMBOLS, _CAPITALS, _DIGITS, _MARKS, _NEWLINE = (np.isin(np.arange(256), list(chars)) for chars in (
    b"#*$%&|<>", b"ABCDEFGHIJKLMNOPQRSTUVWXYZ", b"0123456789", b"!?.,:;\"'()-/", b"\n"))
#: First bytes of the characters that words consist of.
_WORD_CHARS = ((np.arange(256) & 0xC0) != 0x80) & ~BLANK


def _repeated(keys: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Places whose key occurs more than once, and those of them that follow an equal key."""
    order = np.argsort(keys, kind="stable")
    same = keys[order[1:]] == keys[order[:-1]]
    return order[np.concatenate((same, [False])) | np.concatenate(([False], same))], order[1:][same]


def text_statistics(texts: pa.Array) -> list[pa.Array]:
    """The columns of STATISTICS for each text; a null text has zeros."""
    data, offsets = text_bytes(texts)
    starts, ends, first = split_words(data, offsets)
    counts = [np.diff(first), per_text(_WORD_CHARS[data], offsets), per_text(_SYMBOLS[data], offsets)]

    line_start, line_end, line_first = split_words(data, offsets, _NEWLINE)
    worded = np.searchsorted(starts, line_end) > np.searchsorted(starts, line_start)
    lines = np.repeat(np.arange(len(texts)), np.diff(line_first))[worded]
    keys = hash_words(data, line_start[worded], line_end[worded]) ^ mix(lines.astype(np.uint64))
    counts.append(np.bincount(lines[_repeated(keys)[1]], minlength=len(texts)))

    windows, text, start = window_hashes(hash_words(data, starts, ends), first, 5)
    again = _repeated(windows ^ mix(text.astype(np.uint64)))[0]
    counts.append(per_text(covered(start[again], 5, len(starts)), first))
    counts += [per_text(kind[data], offsets) for kind in (_CAPITALS, _DIGITS, _MARKS)]
    return [pa.array(c, pa.int64()) for c in counts]


def _share(part: str, whole: str) -> Column:
    return F.coalesce(F.try_divide(F.col(part).cast("double"), F.col(whole)), F.lit(0.0))


#: What the learned rules may test, by name.
FEATURES: dict[str, Callable[[], Column]] = {
    "symbols_per_word": lambda: _share("n_symbols", "n_words"),
    "capitals_per_char": lambda: _share("n_capitals", "word_chars"),
    "digits_per_char": lambda: _share("n_digits", "word_chars"),
    "marks_per_word": lambda: _share("n_marks", "n_words"),
    "chars_per_word": lambda: _share("word_chars", "n_words"),
    "repeated_words": lambda: _share("n_repeat_words", "n_words"),
    "repeated_lines_per_word": lambda: _share("n_dup_lines", "n_words"),
}


def base_failed() -> Column:
    """Fewer than 10 words, or over a fifth of them in 5-word runs that the text repeats."""
    return (F.col("n_words") < 10) | (100 * F.col("n_repeat_words") > 20 * F.col("n_words"))


@dataclass(frozen=True)
class Test:
    """One threshold on a feature."""

    feature: str
    above: bool
    threshold: float

    def holds(self, x: np.ndarray, names: Sequence[str]) -> np.ndarray:
        values = x[:, names.index(self.feature)]
        return values > self.threshold if self.above else values <= self.threshold

    def column(self) -> Column:
        value = FEATURES[self.feature]()
        return value > self.threshold if self.above else value <= self.threshold


def _all_hold(rule: Sequence[Test], x: np.ndarray, names: Sequence[str]) -> np.ndarray:
    return np.logical_and.reduce([t.holds(x, names) for t in rule]) if rule else np.ones(len(x), bool)


def _grow(x: np.ndarray, bad: np.ndarray, names: Sequence[str]) -> list[Test]:
    """Add the test of the largest information gain until only bad rows are covered."""
    rule: list[Test] = []
    here = np.ones(len(x), bool)
    while len(rule) < 4 and (here & ~bad).any():
        p, n = (here & bad).sum(), (here & ~bad).sum()
        best, gain = None, 1e-9
        for k, name in enumerate(names):
            values = np.unique(x[here, k])
            middles = (values[1:] + values[:-1]) / 2
            for cut in np.unique(np.quantile(middles, np.linspace(0, 1, 64), method="nearest")) if len(middles) else ():
                high = here & (x[:, k] > cut)
                for above, rows in ((True, high), (False, here & ~high)):
                    hit, miss = (rows & bad).sum(), (rows & ~bad).sum()
                    worth = hit * (np.log2(hit / (hit + miss)) - np.log2(p / (p + n))) if hit else 0
                    if worth > gain:
                        best, gain = Test(name, above, float(cut)), worth
        if best is None:
            break
        rule.append(best)
        here &= best.holds(x, names)
    return rule


def learn_rules(x: np.ndarray, bad: np.ndarray, names: Sequence[str], precision: float = 0.95,
                least: int = 5, seed: int = 7) -> list[list[Test]]:
    """Ordered conjunctions that each cover bad rows with at least ``precision`` on unseen rows."""
    rules: list[list[Test]] = []
    dealt = np.random.default_rng(seed).random(len(x)) < 2 / 3
    left = np.ones(len(x), bool)
    while (left & dealt & bad).sum() >= least and len(rules) < 20:
        rule = _grow(x[left & dealt], bad[left & dealt], names)
        test = left & ~dealt

        def value(part: Sequence[Test]) -> float:
            hit = _all_hold(part, x[test], names)
            return ((hit & bad[test]).sum() - (hit & ~bad[test]).sum()) / max(hit.sum(), 1)

        rule = max((rule[:k] for k in range(len(rule), 0, -1)), key=value, default=[])
        hit = left & _all_hold(rule, x, names)
        unseen = hit & ~dealt
        if not rule or (hit & bad).sum() < least or (unseen & bad).sum() < precision * max(unseen.sum(), 1):
            break
        rules.append(rule)
        left &= ~hit
    return rules


def rules_column(rules: Sequence[Sequence[Test]]) -> Column:
    """The number of the first rule that holds, from 1; null if none does."""
    out = F.lit(None).cast("int")
    for number, rule in reversed(list(enumerate(rules, 1))):
        test = rule[0].column()
        for more in rule[1:]:
            test &= more.column()
        out = F.when(test, F.lit(number)).otherwise(out)
    return out


def statistics(docs: DataFrame, text_col: str = "text", keep: Sequence[str] | None = None) -> DataFrame:
    """The kept columns (None: all) with the columns of STATISTICS."""
    return map_text(docs, text_col, keep, lambda: text_statistics, STATISTICS)


def fit_rules(docs: DataFrame, labels: DataFrame, id_col: str = "doc_id", text_col: str = "text",
              max_labelled: int = MAX_LABELLED) -> list[list[Test]]:
    """Learn the decision list from at most about ``max_labelled`` documents with a quality label.

    Labels with a null id or quality are left out.  Without labels of both
    kinds no rule is learned and the base rules decide alone.
    """
    known = labels.select(F.col(id_col).alias("id"), F.col("quality")).dropna()
    share = max_labelled / max(known.count(), 1)
    if share < 1:
        known = known.where(F.pmod(F.xxhash64("id"), F.lit(1_000_000)) < int(share * 1_000_000))
    sample = docs.select(F.col(id_col).alias("id"), F.col(text_col).alias("text"))
    sample = statistics(sample.join(F.broadcast(known), "id"), keep=["id", "quality"])
    rows = (sample.where(~base_failed()).select("id", (F.col("quality") == 0).alias("bad"),
                                                *[f().alias(n) for n, f in FEATURES.items()])
            .toPandas().sort_values(["id", *FEATURES], ignore_index=True))
    return learn_rules(rows[list(FEATURES)].to_numpy(float), rows["bad"].to_numpy(bool), list(FEATURES))


def judge_quality(docs: DataFrame, labels: DataFrame, id_col: str = "doc_id", text_col: str = "text",
                  keep: Sequence[str] | None = None, max_labelled: int = MAX_LABELLED) -> DataFrame:
    """Statistics and verdict of every document.

    Adds to the kept columns (None: all) those of STATISTICS, ``base_failed``,
    ``rule`` (the learned rule that rejects the text, from 1, else null) and
    ``kept``.  A null or empty text has no words and fails the base rules.
    Repeated rows are judged alike.
    """
    rules = fit_rules(docs, labels, id_col, text_col, max_labelled)
    judged = statistics(docs, text_col, keep).withColumn("base_failed", base_failed())
    judged = judged.withColumn("rule", F.when(~F.col("base_failed"), rules_column(rules)))
    return judged.withColumn("kept", ~F.col("base_failed") & F.col("rule").isNull())


def judge_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Text statistics and quality verdict of every document, with rules learned from its labels."""
    return judge_quality(read_table(spark, data_dir, "documents"), read_table(spark, data_dir, "labels"),
                         keep=["doc_id"])
