"""Centroid clustering of whole-number vectors, filtered by N-simplex projection.

A few pivots span a simplex.  A vector's distances to them, measured once and
kept, place it as one more corner of that simplex: its apex.  The distance
between two apexes is never more than the distance between their vectors, and
with one apex mirrored at the base never less.  Each round these bounds leave a
few centroids for every vector, which are then compared exactly, in integers.
Spark adds up each round's sums, so only centroids reach the driver.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import BinaryType, StructField, StructType

from statframe.session import ensure_checkpoint_dir
from statframe.sources.tables import read_table

#: Pivots of the projection; fewer where the starting centroids span less.
PIVOTS = 12
#: Vectors handled at once within a task.
BLOCK_ROWS = 2048
# Share of a squared distance by which rounding may move a bound.
_SLACK = 1e-6


def squared_distances(rows: np.ndarray, point: np.ndarray) -> np.ndarray:
    """Exact squared distances of int64 rows to one point."""
    gap = rows - point
    return np.einsum("ij,ij->i", gap, gap)


class Simplex:
    """Pivots, and the apexes that vectors form over them.

    The first pivot lies at the origin; each further one is the apex over those
    before it.  Candidates with the highest apex become pivots, until ``size``
    are found or all others lie in their span.
    """

    def __init__(self, candidates: np.ndarray, size: int = PIVOTS) -> None:
        self.pivots, self.base = candidates[:1], np.zeros((0, 0))
        while len(self.pivots) < size:
            apexes = self.apexes(candidates)
            best = int(apexes[:, -1].argmax())
            if apexes[best, -1] ** 2 <= 1e-4 * (apexes ** 2).sum(1).max():
                break
            n = len(self.base)
            self.base = np.block([[self.base, np.zeros((n, 1))], [apexes[best][None]]])
            self.pivots = np.vstack((self.pivots, candidates[best]))

    def apexes(self, rows: np.ndarray) -> np.ndarray:
        """One coordinate for each pivot; the last is the height over the pivots' span."""
        to = np.column_stack([squared_distances(rows, pivot) for pivot in self.pivots]).astype(float)
        flat = np.zeros((len(rows), 0))
        if len(self.base):
            products = (to[:, :1] + (self.base ** 2).sum(1) - to[:, 1:]) / 2
            flat = np.linalg.solve(self.base, products.T).T
        return np.column_stack((flat, np.sqrt(np.maximum(to[:, 0] - (flat ** 2).sum(1), 0))))


def possible_centroids(apexes: np.ndarray, centres: np.ndarray) -> np.ndarray:
    """Which centroids' lower bounds do not exceed a row's smallest upper bound; both sides are apexes."""
    own, other = (apexes ** 2).sum(1)[:, None], (centres ** 2).sum(1)
    lower = own + other - 2 * apexes @ centres.T
    upper = lower + 4 * np.outer(apexes[:, -1], centres[:, -1])
    return lower <= upper.min(1)[:, None] + _SLACK * (own + other.max())


def nearest(rows: np.ndarray, apexes: np.ndarray, centroids: np.ndarray, simplex: Simplex) -> tuple[np.ndarray, np.ndarray]:
    """Number of each row's nearest centroid, the smaller one of a tie, and the squared distance."""
    possible = possible_centroids(apexes, simplex.apexes(centroids))
    cluster, distance = np.zeros(len(rows), np.int32), np.full(len(rows), np.iinfo(np.int64).max)
    for number, centroid in enumerate(centroids):
        at = np.flatnonzero(possible[:, number])
        found = squared_distances(rows[at], centroid)
        closer = found < distance[at]
        cluster[at[closer]], distance[at[closer]] = number, found[closer]
    return cluster, distance


def _complete(vector: Column, size: int) -> Column:
    """Whether the vector has ``size`` components, all of them finite."""
    bad = F.exists(vector, lambda x: x.isNull() | F.isnan(x) | (F.abs(x) == float("inf")))
    return (F.size(vector) == size) & ~bad


def _matrices(batches: Iterator[pa.RecordBatch], width: int) -> Iterator[tuple[pa.Array, np.ndarray, np.ndarray]]:
    """Ids, vectors and apexes of each packed block."""
    for batch in batches:
        for ids, rows, apexes in zip(batch.column("ids"), batch.column("vectors"), batch.column("apexes")):
            rows = np.frombuffer(rows.as_buffer(), np.int32).reshape(-1, width).astype(np.int64)
            yield ids.values, rows, np.frombuffer(apexes.as_buffer(), float).reshape(len(rows), -1)


def _add_up(blocks: DataFrame, width: int, size: int,
            measure: Callable[[np.ndarray, np.ndarray], np.ndarray]) -> np.ndarray:
    """Exact sum over all blocks of ``measure(vectors, apexes)``, ``size`` integers."""

    def per_task(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros(size, np.int64)
        for _, rows, apexes in _matrices(batches, width):
            total += measure(rows, apexes)
        at = np.flatnonzero(total).astype(np.int32)
        yield pa.RecordBatch.from_arrays([pa.array(at), pa.array(total[at])], ["place", "value"])

    out = np.zeros(size, np.int64)
    for place, value in blocks.mapInArrow(per_task, "place int, value long").groupBy("place").agg(F.sum("value")).collect():
        out[place] = value
    return out


def cluster_vectors(vectors: DataFrame, id_col: str, vector_col: str, k: int = 40, size: int = 64, rounds: int = 5,
                    scale: int = 256, seed: str = "2") -> DataFrame:
    """Assign every vector of ``size`` finite components to one of ``k`` centroids.

    Components become the integers floor(scale * x).  The first centroids are
    the vectors whose ids have the smallest SHA-256 after ``seed`` and a colon
    (ties, and missing ids, which come last, by the vector itself).  Each round
    moves every centroid to the whole-number mean, rounded down, of the vectors
    nearest to it; one without vectors stays.  With fewer than ``k`` vectors
    each of them is a centroid.

    Returns ``id_col``, ``cluster``, ``distance`` (squared), ``cluster_inertia``
    and ``inertia`` (distances summed over the cluster and over all vectors) and
    ``centroid``.  Vectors of another length, or with a missing or infinite
    component, are left out, and so are other columns; repeated rows each
    count, and an empty table gives no rows.  A component too large for exact
    64-bit distances is an error.
    """
    vector = F.col(f"`{vector_col}`").cast("array<double>")
    rows = vectors.select(F.col(f"`{id_col}`").alias("id"), vector.alias("vector")).where(_complete(F.col("vector"), size))
    key = F.sha2(F.concat(F.lit(f"{seed}:"), F.col("id").cast("string")), 256)
    limit = 2 ** ((60 - size.bit_length()) // 2)

    def whole(values: np.ndarray) -> np.ndarray:
        found = np.floor(scale * values.reshape(-1, size))
        if len(found) and np.abs(found).max() > limit:
            raise ValueError(f"vectors must stay within {limit / scale:g} for exact distances")
        return found.astype(np.int64)

    first = rows.orderBy(key.asc_nulls_last(), "vector").limit(k).select("vector").collect()
    centroids = whole(np.array([r[0] for r in first], float))
    k = len(centroids)
    kind = vectors.schema[id_col].dataType
    if not k:
        return rows.select(F.col("id").alias(id_col), F.lit(0).alias("cluster"), *[
            F.lit(0).cast("long").alias(c) for c in ("distance", "cluster_inertia", "inertia")],
            F.array().cast("array<long>").alias("centroid"))
    simplex = Simplex(centroids)

    def pack(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for at in range(0, batch.num_rows, BLOCK_ROWS):
                part = batch.slice(at, BLOCK_ROWS)
                block = whole(part.column("vector").flatten().to_numpy())
                ids = pa.ListArray.from_arrays(pa.array([0, len(block)], pa.int32()), part.column("id"))
                yield pa.RecordBatch.from_arrays(
                    [ids, pa.array([block.astype(np.int32).tobytes()]), pa.array([simplex.apexes(block).tobytes()])],
                    ["ids", "vectors", "apexes"])

    ensure_checkpoint_dir(vectors.sparkSession)
    packed = StructType([StructField("ids", rows.select(F.array("id")).schema[0].dataType),
                         StructField("vectors", BinaryType()), StructField("apexes", BinaryType())])
    blocks = rows.mapInArrow(pack, packed).checkpoint()

    def sums(block: np.ndarray, apexes: np.ndarray) -> np.ndarray:
        cluster, _ = nearest(block, apexes, centroids, simplex)
        order = np.argsort(cluster, kind="stable")
        found, start, count = np.unique(cluster[order], return_index=True, return_counts=True)
        out = np.zeros((k, size + 1), np.int64)
        out[found, 0], out[found, 1:] = count, np.add.reduceat(block[order], start)
        return out.ravel()

    for _ in range(rounds):
        total = _add_up(blocks, size, k * (size + 1), sums).reshape(k, size + 1)
        moved = np.where(total[:, :1] > 0, total[:, 1:] // np.maximum(total[:, :1], 1), centroids)
        if (moved == centroids).all():
            break
        centroids = moved

    def costs(block: np.ndarray, apexes: np.ndarray) -> np.ndarray:
        cluster, distance = nearest(block, apexes, centroids, simplex)
        out = np.zeros(k, np.int64)
        np.add.at(out, cluster, distance)
        return out

    inertia = _add_up(blocks, size, k, costs).tolist()

    def assign(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for ids, block, apexes in _matrices(batches, size):
            yield pa.RecordBatch.from_arrays([ids, *map(pa.array, nearest(block, apexes, centroids, simplex))],
                                             ["id", "cluster", "distance"])

    assigned = blocks.mapInArrow(assign, StructType([
        StructField("id", kind), *vectors.sparkSession.createDataFrame([], "cluster int, distance long").schema]))
    return assigned.select(
        F.col("id").alias(id_col), "cluster", "distance",
        F.get(F.lit(inertia).cast("array<long>"), "cluster").alias("cluster_inertia"),
        F.lit(sum(inertia)).cast("long").alias("inertia"),
        F.get(F.lit(centroids.tolist()).cast("array<array<long>>"), "cluster").alias("centroid"))


def embedding_clusters(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster of every complete embedding, with a digest of the cluster's final centroid."""
    found = cluster_vectors(read_table(spark, data_dir, "embeddings"), "vec_id", "embedding")
    digest = F.sha2(F.array_join(F.col("centroid").cast("array<string>"), ","), 256)
    return found.withColumn("centroid_sha256", digest).drop("centroid")
