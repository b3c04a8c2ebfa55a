import math

import numpy as np
import pytest

from statframe.operators import concordance


def _brute_tau_b(x, y):
    x = np.asarray(x, dtype=float)
    y = np.asarray(y, dtype=float)
    sx = np.sign(x[:, None] - x[None, :])
    sy = np.sign(y[:, None] - y[None, :])
    s = np.triu(sx * sy, 1).sum()
    n0 = len(x) * (len(x) - 1) / 2
    tx = np.triu(sx == 0, 1).sum()
    ty = np.triu(sy == 0, 1).sum()
    denom = (n0 - tx) * (n0 - ty)
    return (s / math.sqrt(denom) if denom > 0 else None), s


def test_sign_sum_matches_pair_count():
    rng = np.random.default_rng(3)
    for m in (1, 2, 3, 7, 64, 257):
        x = rng.integers(0, 6, m).astype(float)
        y = rng.integers(0, 9, m).astype(float)
        _, s = _brute_tau_b(x, y)
        assert concordance.sign_sum(x, y, np.ones(m)) == pytest.approx(s)


def test_sign_sum_weights_equal_repeated_points():
    x = np.array([1.0, 2.0, 2.0, 5.0])
    y = np.array([3.0, 1.0, 4.0, 1.0])
    c = np.array([2.0, 1.0, 3.0, 2.0])
    _, s = _brute_tau_b(np.repeat(x, c.astype(int)), np.repeat(y, c.astype(int)))
    assert concordance.sign_sum(x, y, c) == pytest.approx(s)


@pytest.mark.parametrize("strip_rows", [40, 10_000])
def test_kendall_grid_path_matches_brute_force(spark, strip_rows):
    rng = np.random.default_rng(7)
    n = 1500
    x = rng.normal(size=n)
    y = 0.5 * x + rng.normal(size=n)
    # A hot x value holding a third of the rows, rounded ties in y, repeated
    # points and rows with a missing coordinate.
    x[: n // 3] = 0.25
    y[::7] = np.round(y[::7], 1)
    x[-20:] = x[:20]
    y[-20:] = y[:20]
    rows = [(float(a), float(b)) for a, b in zip(x, y)] + [(None, 1.0), (2.0, float("nan"))]
    df = spark.createDataFrame(rows, "x double, y double")
    got = concordance.kendall_tau_b(df, "x", "y", strip_rows=strip_rows).collect()[0]
    want, _ = _brute_tau_b(x, y)
    assert got["n"] == n
    assert got["estimate"] == pytest.approx(want, rel=1e-12, abs=1e-12)


def test_kendall_constant_column_is_null(spark):
    df = spark.createDataFrame([(1.0, 1.0), (1.0, 2.0), (1.0, 3.0)], "x double, y double")
    assert concordance.kendall_tau_b(df, "x", "y").collect()[0]["estimate"] is None


def test_latitude_mass_correlation_matches_brute_force(spark, data_root):
    from statframe.plans import hypotheses
    from statframe.plans.common import prepared

    folder = f"{data_root}/sf0.001"
    got = {r["method"]: r for r in hypotheses.latitude_mass_correlation(spark, folder).collect()}
    pdf = prepared(spark, folder).select("reclat", "mass_g_log10").toPandas().dropna()
    x, y = pdf["reclat"].to_numpy(), pdf["mass_g_log10"].to_numpy()
    tau, _ = _brute_tau_b(x, y)
    assert got["kendall"]["n"] == len(x)
    assert got["kendall"]["estimate"] == pytest.approx(tau, rel=1e-12)
    assert got["pearson"]["estimate"] == pytest.approx(np.corrcoef(x, y)[0, 1], rel=1e-9)
    ranks = pdf.rank(method="average")
    assert got["spearman"]["estimate"] == pytest.approx(
        np.corrcoef(ranks["reclat"], ranks["mass_g_log10"])[0, 1], rel=1e-9)
