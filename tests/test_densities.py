"""Kernel densities from series against the direct sum."""

import numpy as np
import pytest

from statframe.operators import charts


@pytest.mark.parametrize("held", [50_000, 10])
def test_series_equal_the_direct_sum(spark, monkeypatch, held):
    monkeypatch.setattr(charts, "HELD_CENTRES", held)
    rng = np.random.default_rng(2)
    groups = {"a": rng.normal(size=3000), "b": np.r_[rng.normal(50, 1e-3, 500), 1000.0], None: np.array([1.0, 4.0]), "one": np.array([3.0])}
    rows = [(g, float(v)) for g, values in groups.items() for v in values]
    found = charts.kde(spark.createDataFrame(rows, "g string, v double").repartition(3), "v", ["g"]).collect()
    every = np.array([v for _, v in rows])
    grid = np.linspace(every.min(), every.max(), 512)
    assert len(found) == 3 * 512
    for g in ("a", "b", None):
        values = groups[g]
        iqr = np.subtract(*np.quantile(values, [0.75, 0.25])) / 1.34
        h = 0.9 * min(values.std(ddof=1), iqr) * len(values) ** -0.2
        direct = np.exp(-((grid[:, None] - values) / h) ** 2 / 2).mean(1) / h / np.sqrt(2 * np.pi)
        mine = sorted((r["j"], r["x"], r["density"]) for r in found if r["g"] == g)
        assert np.allclose([m[1] for m in mine], grid) and np.abs(np.array([m[2] for m in mine]) - direct).max() < 1e-9 * max(1, direct.max())


def test_equal_values_can_be_kept(spark):
    df = spark.createDataFrame([("same", -2.0)] * 4 + [("zero", 0.0)] * 4 + [("many", float(k)) for k in range(5)], "g string, v double")
    assert {r["g"] for r in charts.kde(df, "v", ["g"]).collect()} == {"many"}
    found = charts.kde(df, "v", ["g"], keep_flat=True).collect()
    peak = {g: max(r["density"] for r in found if r["g"] == g) for g in ("same", "zero")}
    h = {"same": 0.9 * 2 * 4 ** -0.2, "zero": 0.9 * 4 ** -0.2}
    assert all(abs(peak[g] - 1 / h[g] / np.sqrt(2 * np.pi)) < 1e-3 for g in peak)
