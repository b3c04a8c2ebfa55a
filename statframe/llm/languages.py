"""Language identification in two steps: first the language family, then the language within it.

Texts become normalised counts of hashed three-byte sequences.  Linear support
vector machines, one for each pair, first tell families apart and then the
closely related languages of the chosen family.  They are trained in numpy on a
bounded sample of labelled documents.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence
from itertools import combinations

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from statframe.llm.rows import map_text
from statframe.llm.words import LOWER, per_text, text_bytes
from statframe.sources.tables import read_table

#: Languages by family; a language that is not listed forms a family of its own.
FAMILIES = {
    "germanic": ("en", "de", "nl", "sv", "da", "no", "is"),
    "romance": ("es", "fr", "it", "pt", "ro", "ca", "gl"),
    "slavic": ("ru", "uk", "pl", "cs", "sk", "bg", "sr", "hr", "sl"),
    "turkic": ("tr", "az", "kk", "uz"),
}
#: At most about this many labelled documents of each language are used for training.
SAMPLE_PER_LANGUAGE = 1500
FEATURES = 4096
UNKNOWN = "und"

# Bytes other than letters (ASCII letters and all bytes of longer characters) become spaces.
_FOLD = np.where(np.isin(LOWER, np.arange(97, 123)) | (np.arange(256) >= 128), LOWER, 32).astype(np.uint8)
_LETTER = (_FOLD >= 97) & (_FOLD < 123)


def family_of(language: str) -> str:
    return next((f for f, members in FAMILIES.items() if language in members), language)


def features(texts: pa.Array) -> np.ndarray:
    """One unit vector per text; zeros for a text without letters."""
    data, offsets = text_bytes(texts)
    folded = _FOLD[data]
    if len(data) > 1:  # capitals of the Latin-1 letters, such as É
        capital = (data[:-1] == 0xC3) & (data[1:] >= 0x80) & (data[1:] <= 0x9E)
        folded[1:][capital] += 32
    codes = np.zeros(len(data), np.uint32)
    if len(data) > 2:
        wide = folded.astype(np.uint32)
        codes[:-2] = (wide[:-2] << 16 | wide[1:-1] << 8 | wide[2:]) * np.uint32(2654435761) >> np.uint32(20)
    rows = np.repeat(np.arange(len(texts)), np.diff(offsets))
    use = np.ones(len(data), bool)  # sequences that begin in a text's last two bytes run into the next text
    for back in (1, 2):
        at = offsets[1:] - back
        use[at[at >= 0]] = False
    counts = np.bincount(rows[use] * FEATURES + codes[use], minlength=len(texts) * FEATURES)
    x = np.sqrt(counts.reshape(len(texts), FEATURES)).astype(np.float32)
    return x / np.maximum(np.linalg.norm(x, axis=1, keepdims=True), 1e-9)


def train_svm(x: np.ndarray, y: np.ndarray, penalty: float = 1e-4, steps: int = 150) -> np.ndarray:
    """Weights and bias that minimise the squared hinge loss; ``y`` is -1 or 1, both sides weigh the same."""
    x = np.hstack((x, np.ones((len(x), 1), x.dtype)))
    share = np.where(y > 0, 0.5 / max((y > 0).sum(), 1), 0.5 / max((y < 0).sum(), 1)).astype(np.float32)
    w = ahead = np.zeros(x.shape[1], np.float32)
    for step in range(steps):
        gap = np.maximum(0, 1 - y * (x @ ahead))
        new = ahead - 0.2 * (penalty * ahead - 2 * ((share * y * gap) @ x))
        w, ahead = new, new + step / (step + 3) * (new - w)
    return w


class Discriminator:
    """Chooses one of several classes by a linear machine for each pair."""

    def __init__(self, x: np.ndarray, names: np.ndarray) -> None:
        self.names = sorted(set(names))
        self.pairs = list(combinations(range(len(self.names)), 2))
        machines = []
        for a, b in self.pairs:
            rows = (names == self.names[a]) | (names == self.names[b])
            machines.append(train_svm(x[rows], np.where(names[rows] == self.names[a], 1, -1).astype(np.float32)))
        self.weights = np.array(machines, np.float32).reshape(len(self.pairs), -1)

    def choose(self, x: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Index of the class with the best summed chances against the others, and its mean chance."""
        chance = np.zeros((len(x), len(self.names)), np.float32)
        if not self.pairs:
            return np.zeros(len(x), np.int64), np.ones(len(x))
        margin = x @ self.weights[:, :-1].T + self.weights[:, -1]
        for (a, b), won in zip(self.pairs, (1 / (1 + np.exp(-4 * margin))).T):
            chance[:, a] += won
            chance[:, b] += 1 - won
        return chance.argmax(1), chance.max(1) / (len(self.names) - 1)


class LanguageModel:
    """A discriminator of families and one of languages for each family."""

    def __init__(self, x: np.ndarray, languages: np.ndarray) -> None:
        families = np.array([family_of(name) for name in languages], object)
        self.families = Discriminator(x, families)
        self.within = [Discriminator(x[families == f], languages[families == f]) for f in self.families.names]

    def predict(self, texts: pa.Array) -> list[pa.Array]:
        """Language and score of each text; UNKNOWN with score 0 for a text without letters."""
        names, scores = np.full(len(texts), UNKNOWN, object), np.zeros(len(texts))
        for at in range(0, len(texts), 256):
            part = texts.slice(at, 256)
            data, offsets = text_bytes(part)
            lettered = per_text(_LETTER[data], offsets) > 0
            for k in np.flatnonzero(~lettered):
                lettered[k] = any(map(str.isalpha, part[int(k)].as_py() or ""))
            x = features(part)
            family, sure = self.families.choose(x)
            for f in np.unique(family[lettered]):
                rows = np.flatnonzero(lettered & (family == f))
                language, surer = self.within[f].choose(x[rows])
                names[at + rows] = np.array(self.within[f].names, object)[language]
                scores[at + rows] = sure[rows] * surer
        return [pa.array(names, pa.string()), pa.array(np.clip(scores, 0, 1))]


def held_out(id_col: str = "doc_id") -> Column:
    """The quarter of the documents that training never sees, by a checksum of the id."""
    return F.crc32(F.col(id_col).cast("string").cast("binary")) % 4 == 2


def train(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", lang_col: str = "lang",
          per_language: int = SAMPLE_PER_LANGUAGE) -> LanguageModel | None:
    """Fit on at most about ``per_language`` labelled texts of each language; None without any."""
    known = docs.select(F.col(id_col).alias("id"), F.col(text_col).alias("text"), F.col(lang_col).alias("lang")).dropna()
    sizes = {r["lang"]: r["count"] for r in known.groupBy("lang").count().collect()}
    if not sizes:
        return None
    share = F.create_map(*[F.lit(v) for lang, n in sorted(sizes.items()) for v in (lang, int(1e6 * min(1, per_language / n)))])
    sample = known.where(F.pmod(F.xxhash64("id"), F.lit(1_000_000)) < share[F.col("lang")])

    def vectors() -> Callable[[pa.Array], list[pa.Array]]:
        return lambda texts: [pa.array([row.tobytes() for at in range(0, len(texts), 256)
                                        for row in features(texts.slice(at, 256)).astype(np.float16)], pa.binary())]

    rows = map_text(sample, "text", ["id", "lang"], vectors, "x binary").toPandas()
    rows = rows.sort_values(["id", "lang", "x"], ignore_index=True)
    x = np.frombuffer(b"".join(rows["x"]), np.float16).reshape(-1, FEATURES).astype(np.float32)
    return LanguageModel(x, rows["lang"].to_numpy(object)) if len(rows) else None


def predict(docs: DataFrame, model: LanguageModel | None, text_col: str = "text",
            keep: Sequence[str] | None = None) -> DataFrame:
    """The kept columns (None: all) with ``lang_pred`` and ``score`` (0 to 1).

    A null text, one without letters, and every text when there is no model are
    ``und`` with score 0.  Repeated rows get the same prediction.
    """
    def work() -> Callable[[pa.Array], list[pa.Array]]:
        if model is None:
            return lambda texts: [pa.array([UNKNOWN] * len(texts), pa.string()), pa.array([0.0] * len(texts))]
        return model.predict

    return map_text(docs, text_col, keep, work, "lang_pred string, score double")


def document_languages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predicted language of every document, from a model that never saw the held-out quarter."""
    docs = read_table(spark, data_dir, "documents")
    model = train(docs.where(~held_out()))
    return predict(docs.select("doc_id", "text", held_out().alias("held_out")), model, keep=["doc_id", "held_out"])
