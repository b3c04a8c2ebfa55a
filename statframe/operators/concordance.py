"""Exact concordance sums for Kendall's tau-b, without pairing rows.

For weighted points (x, y, c) the concordance sum is

    S = sum over pairs of points  c_i c_j sign(x_i - x_j) sign(y_i - y_j)

(tied pairs contribute nothing).  A row-level self-join would emit n^2
pairs; here the pairs are split by where they fall on a grid of value
buckets:

* both coordinates in different buckets: the sign is the sign of the bucket
  indices, so these pairs are the concordance sum of the (much smaller)
  grid of bucket cells, computed by the same method;
* the same x bucket: summed exactly inside each x strip;
* the same y bucket: summed exactly inside each y strip;
* the same x and y bucket: counted by both strips, so the per-cell sums are
  subtracted once.

Buckets come from approximate quantiles of the distinct points; every cut
value gets a bucket of its own, so a value that holds a large share of the
rows sits in a one-value strip, whose sum is zero and is skipped.  Other
strips hold about ``strip_rows`` distinct points, and each is solved in its
task by a vectorized merge count in O(m log^2 m).  Cut points only change
the balance, never the result.
"""

from __future__ import annotations

import math

import numpy as np
import pandas as pd
from pyspark.ml.feature import Bucketizer
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

# Distinct (x, y) points solved in one task.
STRIP_ROWS = 1_000_000


def sign_sum(x: np.ndarray, y: np.ndarray, c: np.ndarray) -> float:
    """Concordance sum of weighted points, exact, in O(m log^2 m).

    Points are sorted by (x, y).  For every point, the weight of earlier
    points with a smaller and with a larger y is found by a bottom-up merge
    count; pairs tied in x were then counted as concordant whenever their y
    differ, which is subtracted at the end.
    """
    m = len(x)
    if m < 2:
        return 0.0
    order = np.lexsort((y, x))
    x = np.asarray(x, dtype=float)[order]
    y = np.asarray(y, dtype=float)[order]
    w = np.asarray(c, dtype=float)[order]
    _, yr = np.unique(y, return_inverse=True)
    yr = yr.astype(np.int64)
    span = int(yr.max()) + 2
    pos = np.arange(m, dtype=np.int64)
    below = np.zeros(m)
    below_eq = np.zeros(m)
    size = 1
    while size < m:
        block = pos // (2 * size)
        left = (pos // size) % 2 == 0
        right = ~left
        keys = block[left] * span + yr[left]
        o = np.argsort(keys, kind="stable")
        keys = keys[o]
        cum = np.concatenate(([0.0], np.cumsum(w[left][o])))
        rb = block[right] * span
        rk = rb + yr[right]
        start = cum[np.searchsorted(keys, rb, "left")]
        below[right] += cum[np.searchsorted(keys, rk, "left")] - start
        below_eq[right] += cum[np.searchsorted(keys, rk, "right")] - start
        size *= 2
    earlier = np.cumsum(w) - w
    above = earlier - below_eq
    a = float(np.sum(w * (below - above)))
    # Pairs tied in x come sorted by y, so they were counted +1 when y differ.
    x_new = np.concatenate(([True], x[1:] != x[:-1]))
    xy_new = x_new | np.concatenate(([True], y[1:] != y[:-1]))
    wx = np.add.reduceat(w, np.flatnonzero(x_new))
    wxy = np.add.reduceat(w, np.flatnonzero(xy_new))
    return a - (float(np.sum(wx * wx)) - float(np.sum(wxy * wxy))) / 2.0


def _strip_sums(df: DataFrame, keys: list[str]) -> float:
    """Sum of the concordance sums of the groups of ``keys``, one task per group."""
    def solve(pdf: pd.DataFrame) -> pd.DataFrame:
        s = sign_sum(pdf["x"].to_numpy(), pdf["y"].to_numpy(), pdf["c"].to_numpy())
        return pd.DataFrame({"s": [s]})

    out = (df.select(*keys, "x", "y", "c").groupBy(*keys).applyInPandas(solve, "s double")
           .agg(F.sum("s").alias("s")).collect()[0]["s"])
    return float(out or 0.0)


def _splits(cuts: list[float]) -> tuple[list[float], list[bool]]:
    """Bucket splits that give each cut value a bucket of its own.

    Returns the splits and, per bucket, whether it holds a single value.
    """
    splits = [-math.inf]
    single: list[bool] = []
    for c in sorted(set(float(v) for v in cuts)):
        if c == math.inf:
            continue
        if c > splits[-1]:
            splits.append(c)
            single.append(False)
        up = float(np.nextafter(c, math.inf))
        splits.append(up)
        single.append(True)
    splits.append(math.inf)
    single.append(False)
    return splits, single


def concordance_sum(points: DataFrame, strip_rows: int = STRIP_ROWS) -> float:
    """Exact concordance sum of weighted points (columns x, y: double; c: count).

    ``points`` should hold distinct (x, y) with their row counts, without
    nulls or NaN.  Each level of the recursion at least quarters the number
    of points, so it ends after O(log n) levels.
    """
    # Two buckets per axis give at most 9 cells, so a level shrinks whenever
    # it has more points than this floor.
    strip_rows = max(strip_rows, 16)
    pts = points.select(F.col("x").cast("double").alias("x"), F.col("y").cast("double").alias("y"),
                        F.col("c").cast("double").alias("c")).persist()
    try:
        d = pts.count()
        if d <= strip_rows:
            return _strip_sums(pts.withColumn("_one", F.lit(0)), ["_one"])
        # Enough buckets for strips of about strip_rows points, but at most
        # sqrt(d)/4 per axis: with the one-value buckets that is at most
        # sqrt(d)/2 buckets per axis, so the cell grid holds at most d/4 cells.
        buckets = max(2, min(math.ceil(2 * d / strip_rows), int(math.sqrt(d) / 4)))
        probs = [i / buckets for i in range(1, buckets)]
        acc = max(10_000, 20 * buckets)
        cuts = pts.agg(F.percentile_approx("x", probs, acc).alias("cx"),
                       F.percentile_approx("y", probs, acc).alias("cy")).collect()[0]
        sx, single_x = _splits(cuts["cx"])
        sy, single_y = _splits(cuts["cy"])
        tagged = Bucketizer(splitsArray=[sx, sy], inputCols=["x", "y"],
                            outputCols=["_bx", "_by"]).transform(pts)
        flag_x = F.array(*[F.lit(v) for v in single_x])
        flag_y = F.array(*[F.lit(v) for v in single_y])
        tagged = (tagged.withColumn("_bx", F.col("_bx").cast("int")).withColumn("_by", F.col("_by").cast("int"))
                  .withColumn("_sx", F.element_at(flag_x, F.col("_bx") + 1))
                  .withColumn("_sy", F.element_at(flag_y, F.col("_by") + 1))
                  .persist())
        try:
            cells = tagged.groupBy("_bx", "_by").agg(F.sum("c").alias("c")) \
                .select(F.col("_bx").alias("x"), F.col("_by").alias("y"), "c")
            s_grid = concordance_sum(cells, strip_rows)
            # One-value strips have a zero sum: every pair in them is tied.
            s_x = _strip_sums(tagged.filter(~F.col("_sx")), ["_bx"])
            s_y = _strip_sums(tagged.filter(~F.col("_sy")), ["_by"])
            s_cell = _strip_sums(tagged.filter(~F.col("_sx") & ~F.col("_sy")), ["_bx", "_by"])
            return s_grid + s_x + s_y - s_cell
        finally:
            tagged.unpersist()
    finally:
        pts.unpersist()


def kendall_tau_b(df: DataFrame, x: str, y: str, strip_rows: int = STRIP_ROWS) -> DataFrame:
    """Kendall's tau-b of two columns on complete pairs, exact for any number of distinct values.

    ``(C - D) / sqrt((n0 - tx) (n0 - ty))`` with n0 all pairs and tx, ty the
    pairs tied in x and in y.  Returns one row (n, estimate); the estimate is
    null when either column is constant.
    """
    pts = (df.select(F.col(x).cast("double").alias("x"), F.col(y).cast("double").alias("y"))
           .filter(F.col("x").isNotNull() & ~F.isnan("x") & F.col("y").isNotNull() & ~F.isnan("y"))
           .groupBy("x", "y").agg(F.count(F.lit(1)).alias("c"))
           .persist())
    try:
        def tied(col: str):
            # Pairs tied in one column, and the total row count on the way.
            return (pts.groupBy(col).agg(F.sum("c").cast("double").alias("t"))
                    .agg(F.sum(F.col("t") * (F.col("t") - 1) / 2).alias("v"), F.sum("t").alias("n"))
                    .collect()[0])

        by_x = tied("x")
        tot = by_x["n"] or 0.0
        tx = by_x["v"] or 0.0
        ty = tied("y")["v"] or 0.0
        n0 = tot * (tot - 1) / 2
        s = concordance_sum(pts, strip_rows) if tot > 1 else 0.0
        denom = math.sqrt((n0 - tx) * (n0 - ty)) if (n0 - tx) > 0 and (n0 - ty) > 0 else 0.0
        tau = s / denom if denom > 0 else None
        return df.sparkSession.createDataFrame([(int(tot), tau)], "n bigint, estimate double")
    finally:
        pts.unpersist()
