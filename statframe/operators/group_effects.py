"""Least squares with a level of its own for every group, however many groups there are.

Indicator columns for thousands of groups would need a cross-product matrix of
their square.  Sums per group eliminate them instead: what is left is a small
problem in the other terms, centred within groups, and each group's level
follows from its means.
"""

from __future__ import annotations

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from statframe.operators.models import Design, column_moments, sequential_cholesky


def adjusted_group_means(frame: DataFrame, design: Design, group: str) -> DataFrame:
    """What each group's mean response would be at the average of all other terms.

    ``frame`` and ``design`` come from ``models.model_frame`` with ``group``
    among the columns kept; a null group is a group.  The model has a free
    level per group and a common slope for each design column; a column that is
    a combination of the groups and earlier columns is left out.

    Returns group, ``n``, ``estimate`` and ``std_error``, which is null where
    the model fits every row exactly for want of rows.
    """
    p = len(design.names)
    mean, scale, _ = column_moments(frame, p)
    z = [(F.col(f"_x{i}") - F.lit(float(mean[i]))) / F.lit(float(scale[i])) if scale[i] > 0 else F.lit(0.0) for i in range(p)]
    columns = [*z, F.col("_y")]
    pairs = [(a, b) for a in range(p + 1) for b in range(a, p + 1)]
    rows = frame.select(F.col(f"`{group}`").alias("group"), *[c.alias(f"c{i}") for i, c in enumerate(columns)])
    groups = rows.groupBy("group").agg(
        F.count(F.lit(1)).alias("n"), *[F.avg(f"c{i}").alias(f"m{i}") for i in range(p + 1)],
        # Products around the group's own means, so that nothing is lost to rounding.
        *[(F.covar_pop(f"c{a}", f"c{b}") * F.count(F.lit(1))).alias(f"s{a}_{b}") for a, b in pairs]).checkpoint()
    total = groups.agg(F.sum("n"), F.count(F.lit(1)), *[F.sum(f"s{a}_{b}") for a, b in pairs],
                       *[F.sum(F.col("n") * F.col(f"m{i}")) for i in range(p)]).first()
    if not total[0]:
        return groups.select(F.col("group").alias(group), "n", F.col(f"m{p}").alias("estimate"), F.lit(None).cast("double").alias("std_error"))
    within = np.zeros((p + 1, p + 1))
    for (a, b), value in zip(pairs, total[2:]):
        within[a, b] = within[b, a] = value
    # A column whose spread lies between groups only is a combination of them.
    within[:p, :p][np.diag(within)[:p] < 1e-10 * total[0]] = 0
    kept, root, products, rest = sequential_cholesky(within[:p, :p], within[:p, p], within[p, p])
    slopes, inverse = np.zeros(p), np.zeros((p, p))
    if kept.any():
        solved = np.linalg.inv(root)
        slopes[kept], inverse[np.ix_(kept, kept)] = solved @ products, solved @ solved.T
    free = total[0] - total[1] - int(kept.sum())
    average = np.array(total[2 + len(pairs):], float) / total[0]
    away = [F.lit(float(average[i])) - F.col(f"m{i}") for i in range(p)]
    shift, extra = F.lit(0.0), F.lit(0.0)
    for i in np.flatnonzero(kept):
        shift = shift + F.lit(float(slopes[i])) * away[i]
        for j in np.flatnonzero(kept):
            extra = extra + F.lit(float(inverse[i, j])) * away[i] * away[j]
    error = F.sqrt(F.lit(rest / free) * (1 / F.col("n") + extra)) if free > 0 else F.lit(None).cast("double")
    return groups.select(F.col("group").alias(group), "n", (F.col(f"m{p}") + shift).alias("estimate"), error.alias("std_error"))
