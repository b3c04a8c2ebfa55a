"""The tables behind charts: histograms, box plots, densities, scatter and map points.

Charts are returned as data, one row per bar, box, curve point or map point,
so that any plotting tool can draw them.  Shared ranges (histogram and
density grids) are two scalars computed in one aggregate; everything
row-sized stays on the cluster.
"""

from __future__ import annotations

import math
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from statframe.operators.prep import filter_finite
from statframe.operators.ranking import exact_quantiles, null_safe_join, with_group_values


def _range(df: DataFrame, col: str) -> tuple[float | None, float | None]:
    r = df.agg(F.min(col).alias("lo"), F.max(col).alias("hi")).collect()[0]
    return r["lo"], r["hi"]


def histogram(df: DataFrame, x: str, by: list[str] | tuple = (), bins: int = 30) -> DataFrame:
    """Counts per group on ``bins`` shared bins centred from min to max.

    Width w = (max - min)/(bins - 1); bin i is centred at min + i·w and covers
    (centre - w/2, centre + w/2], so the minimum falls in bin 0.  Counts are
    per group (not stacked); only non-empty bins appear.
    """
    by = list(by)
    data = filter_finite(df.withColumn("_x", F.col(x).cast("double")), "_x")
    lo, hi = _range(data, "_x")
    if lo is None:
        return df.sparkSession.createDataFrame(
            [], ", ".join([f"`{b}` string" for b in by] + ["bin int", "x_low double",
                                                           "x_high double", "n bigint"]))
    w = (hi - lo) / (bins - 1) if bins > 1 else 0.0
    if w > 0:
        idx = F.ceil((F.col("_x") - F.lit(lo)) / F.lit(w) - F.lit(0.5))
        idx = F.least(F.greatest(idx, F.lit(0)), F.lit(bins - 1)).cast("int")
    else:
        idx = F.lit(0)
    counts = data.groupBy(*by, idx.alias("bin")).agg(F.count(F.lit(1)).alias("n"))
    centre = F.lit(lo) + F.col("bin") * F.lit(w)
    return counts.select(*by, "bin", (centre - F.lit(w / 2)).alias("x_low"),
                         (centre + F.lit(w / 2)).alias("x_high"), "n")


def boxplot_stats(df: DataFrame, y: str, by: list[str] | tuple = (),
                  id_col: str | None = None) -> tuple[DataFrame, DataFrame]:
    """Box statistics per group and the outlying rows.

    Type-7 quartiles; whiskers at the most extreme values within 1.5·IQR of
    the box; outliers are values beyond the whiskers, which one more pass finds
    without a shuffle of the values.  The outlier listing is a separate, lazy
    pass.  Returns (boxes, outliers) where outliers lists
    ``by..., id_col, y``.
    """
    by = list(by)
    data = filter_finite(df, y)
    quart = exact_quantiles(data, y, [0.25, 0.5, 0.75], by, ["q1", "median", "q3"])
    iqr = F.col("q3") - F.col("q1")
    fences = quart.select(*by, "n", "q1", "median", "q3", (F.col("q1") - 1.5 * iqr).alias("_lo"),
                          (F.col("q3") + 1.5 * iqr).alias("_hi")).checkpoint()  # one row per group
    tagged = with_group_values(data.select(*by, y), fences.select(*by, "_lo", "_hi"), by)
    v = F.col(y)
    inside = (v >= F.col("_lo")) & (v <= F.col("_hi"))
    aggs = [F.min(F.when(inside, v)).alias("whisker_low"), F.max(F.when(inside, v)).alias("whisker_high"),
            F.count_if(~inside).alias("n_outliers")]
    whisk = tagged.groupBy(*by).agg(*aggs) if by else tagged.agg(*aggs)
    boxes = (null_safe_join(fences, whisk, by) if by else fences.join(whisk))
    boxes = boxes.select(*by, "n", "q1", "median", "q3", "whisker_low", "whisker_high", "n_outliers")
    keep = [c for c in [id_col] if c]
    rows = with_group_values(data, fences.select(*by, "_lo", "_hi"), by)
    outliers = rows.filter((F.col(y) < F.col("_lo")) | (F.col(y) > F.col("_hi"))).select(*by, *keep, y)
    return boxes, outliers


# exp(-z^2 / 2) is zero in double precision from here on.
KERNEL_REACH = 39.0
# Terms of the kernel's series; with values at most half a bandwidth from their centre it is exact to 1e-13.
SERIES_TERMS = 18
# A task turns its series into sums at the points when it holds this many centres.
HELD_CENTRES = 50_000


def _series_at(points: np.ndarray, centres: np.ndarray, moments: np.ndarray, h: float) -> np.ndarray:
    """Kernel sums at the points from each centre's moments, by Hermite polynomials."""
    total = np.zeros(len(points))
    for at in range(0, len(centres), 256):
        u = (points - centres[at:at + 256, None]) / h
        near = np.abs(u) < KERNEL_REACH + 1
        u = np.where(near, u, 0.0)
        part, before, now = np.zeros_like(u), np.zeros_like(u), np.ones_like(u)
        for k in range(SERIES_TERMS):
            part += moments[k, at:at + 256, None] * now
            before, now = now, u * now - k * before
        total += np.where(near, part * np.exp(-u * u / 2), 0.0).sum(0)
    return total


def _kernel_sums(batches: Iterator[pa.RecordBatch], points: np.ndarray) -> Iterator[pa.RecordBatch]:
    """Sums of exp(-((point - x) / h)^2 / 2) at all points, per group, for the rows (_g, _x, h) of one task."""
    factorial = np.cumprod([1.0, *range(1, SERIES_TERMS)])[:, None]
    held, size = {}, 0

    def flush() -> Iterator[pa.RecordBatch]:
        for g, (h, parts) in held.items():
            boxes, place = np.unique(np.concatenate([b for b, _ in parts]), return_inverse=True)
            moments = np.concatenate([m for _, m in parts], axis=1)
            moments = np.array([np.bincount(place, row, len(boxes)) for row in moments])
            sums = _series_at(points, points[0] + (boxes + 0.5) * h, moments, h)
            yield pa.RecordBatch.from_arrays([pa.array(np.full(len(points), g)), pa.array(np.arange(len(points), dtype=np.int32)),
                                              pa.array(sums)], ["_g", "j", "_s"])

    for batch in batches:
        group, x, width = (batch.column(c).to_numpy() for c in ("_g", "_x", "h"))
        order = np.argsort(group, kind="stable")
        for rows in np.split(order, np.flatnonzero(np.diff(group[order])) + 1) if len(order) else ():
            g, h = int(group[rows[0]]), float(width[rows[0]])
            place = (x[rows] - points[0]) / h
            boxes, inverse = np.unique(np.floor(place), return_inverse=True)
            off = place - boxes[inverse] - 0.5
            moments = np.array([np.bincount(inverse, off ** k, len(boxes)) for k in range(SERIES_TERMS)]) / factorial
            held.setdefault(g, (h, []))[1].append((boxes, moments))
            size += len(boxes)
        if size > HELD_CENTRES:
            yield from flush()
            held, size = {}, 0
    yield from flush()


def kde(df: DataFrame, x: str, by: list[str] | tuple = (), points: int = 512, keep_flat: bool = False) -> DataFrame:
    """Gaussian kernel density per group on ``points`` shared grid points.

    Bandwidth h = 0.9·min(sd, IQR/1.34)·n^-0.2 (sd alone when the IQR is 0).
    Groups with fewer than 2 values drop, and so do those with only equal ones,
    unless ``keep_flat`` gives these the value's size (1 for zeros) as their sd.
    Each task gathers its values around centres one bandwidth apart and adds up
    a series per centre, so a group's sums at the points are all that a task
    shuffles.
    """
    by = list(by)
    data = filter_finite(df.withColumn("_x", F.col(x).cast("double")), "_x")
    stats = exact_quantiles(data, "_x", [0.25, 0.75], by, ["q1", "q3"],
                            also=[F.stddev_samp("_x").alias("sd"), F.min("_x").alias("_least"), F.max("_x").alias("_most")])
    iqr, flat = (F.col("q3") - F.col("q1")) / F.lit(1.34), F.col("_least") == F.col("_most")
    spread = F.when(iqr > 0, F.least(F.col("sd"), iqr)).otherwise(F.col("sd"))
    size = F.when(F.col("_least") == 0, 1.0).otherwise(F.abs("_least")) if keep_flat else F.lit(0.0)
    h = 0.9 * F.when(flat, size).otherwise(spread) * F.pow(F.col("n"), F.lit(-0.2))
    stats = stats.select(*by, "n", h.alias("h"), "_least", "_most", F.monotonically_increasing_id().alias("_g")).checkpoint()
    lo, hi = stats.agg(F.min("_least"), F.max("_most")).first()
    stats = stats.filter("n >= 2 AND h > 0").drop("_least", "_most")
    grid = np.linspace(lo or 0.0, hi or 0.0, points)
    rows = with_group_values(data.select(*by, "_x"), stats, by)
    sums = rows.select("_g", "_x", "h").mapInArrow(lambda batches: _kernel_sums(batches, grid), "_g long, j int, _s double")
    norm = F.lit(1.0 / math.sqrt(2 * math.pi)) / (F.col("n") * F.col("h"))
    step = (grid[-1] - grid[0]) / (points - 1) if points > 1 else 0.0
    return sums.groupBy("_g", "j").agg(F.sum("_s").alias("_s")).join(stats, "_g").select(
        *by, "j", (F.lit(float(grid[0])) + F.col("j") * F.lit(float(step))).alias("x"), (F.col("_s") * norm).alias("density"))


def scatter_points(df: DataFrame, x: str, y: str, colour: str | None = None,
                   id_col: str | None = None) -> DataFrame:
    """Every (x, y[, colour]) point with both coordinates present."""
    cols = ([F.col(id_col)] if id_col else []) + [F.col(x).cast("double").alias("x"),
                                                  F.col(y).cast("double").alias("y")]
    if colour:
        cols.append(F.col(colour).alias("colour"))
    out = df.select(*cols)
    return out.filter(F.col("x").isNotNull() & ~F.isnan("x") & F.col("y").isNotNull() & ~F.isnan("y"))


def mercator(lon: Column, lat: Column) -> tuple[Column, Column]:
    """Web-Mercator style projection: x = radians(lon), y = ln(tan(pi/4 + radians(lat)/2))."""
    return F.radians(lon), F.log(F.tan(F.lit(math.pi / 4) + F.radians(lat) / 2))


def geo_points(df: DataFrame, lon: str, lat: str, colour: str | None = None,
               id_col: str | None = None) -> DataFrame:
    """Projected points; longitudes outside [-180, 180] and the poles drop."""
    lo, la = F.col(lon).cast("double"), F.col(lat).cast("double")
    kept = df.filter(lo.between(-180, 180) & (la > -90) & (la < 90))
    x, y = mercator(lo, la)
    cols = ([F.col(id_col)] if id_col else []) + [x.alias("x"), y.alias("y")]
    if colour:
        cols.append(F.col(colour))
    return kept.select(*cols)


def grid_counts(df: DataFrame, lon: str, lat: str, by: list[str] | tuple = (),
                cell_degrees: float = 1.0) -> DataFrame:
    """Row counts per latitude/longitude cell (90 and 180 go in the cell below)."""
    lo, la = F.col(lon).cast("double"), F.col(lat).cast("double")
    kept = df.filter(lo.between(-180, 180) & la.between(-90, 90))
    lat_cell = F.least(F.floor(la / cell_degrees) * cell_degrees, F.lit(90 - cell_degrees))
    lon_cell = F.least(F.floor(lo / cell_degrees) * cell_degrees, F.lit(180 - cell_degrees))
    return kept.groupBy(*by, lat_cell.cast("int").alias("lat_cell"),
                        lon_cell.cast("int").alias("lon_cell")).agg(F.count(F.lit(1)).alias("n"))
