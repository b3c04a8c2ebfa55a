"""Adjusted group means against least squares with an indicator per group."""

import numpy as np
import pytest

from statframe.operators import models
from statframe.operators.group_effects import adjusted_group_means


@pytest.mark.parametrize("n_groups", [3, 150])
def test_equals_indicator_regression(spark, n_groups):
    rng = np.random.default_rng(n_groups)
    group = np.r_[np.arange(n_groups), rng.integers(0, n_groups, 400)]
    a, c = rng.normal(2000, 9, len(group)), rng.normal(size=len(group))
    b = (group % 2).astype(float)  # a combination of the groups
    y = group % 7 + 0.1 * (a - 2000) - c + rng.normal(size=len(group))
    rows = [(None if g == 0 else f"g{g}", *map(float, r)) for g, *r in zip(group, y, a, b, c)]
    df = spark.createDataFrame(rows, "g string, y double, a double, b double, c double").repartition(3)
    frame, design = models.model_frame(df, "y", ["a", "b", "c"], ["g"])
    full = np.column_stack([group[:, None] == np.arange(n_groups), a - 2000, c]).astype(float)
    inverse = np.linalg.inv(full.T @ full)
    beta = inverse @ full.T @ y
    sigma2 = ((y - full @ beta) ** 2).sum() / (len(y) - n_groups - 2)
    found = {r["g"]: r for r in adjusted_group_means(frame, design, "g").collect()}
    assert len(found) == n_groups
    for g in range(n_groups):
        at = np.r_[np.arange(n_groups) == g, (a - 2000).mean(), c.mean()]
        r = found[None if g == 0 else f"g{g}"]
        assert r["n"] == (group == g).sum()
        assert abs(r["estimate"] - at @ beta) < 1e-8 and abs(r["std_error"] - np.sqrt(sigma2 * at @ inverse @ at)) < 1e-8


def test_single_rows_have_no_error(spark):
    df = spark.createDataFrame([("a", 1.0, 2.0), ("b", 3.0, 4.0)], "g string, y double, x double")
    frame, design = models.model_frame(df, "y", ["x"], ["g"])
    assert sorted(map(tuple, adjusted_group_means(frame, design, "g").collect())) == [("a", 1, 1.0, None), ("b", 1, 3.0, None)]
    assert adjusted_group_means(frame.where("false"), design, "g").collect() == []
