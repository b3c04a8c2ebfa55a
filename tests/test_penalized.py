"""Penalized logistic fits against their optimality conditions and against fits of each fold by itself."""

import numpy as np
import pytest
from pyspark.sql import functions as F

from statframe.operators import models, penalized


@pytest.fixture(scope="module")
def data():
    rng = np.random.default_rng(11)
    x = np.column_stack([rng.normal(2000, 20, 400), rng.normal(size=400), rng.normal(size=400), np.full(400, 3.0)])
    x[:, 2] = 0.9 * x[:, 1] + 0.3 * x[:, 2]
    y = (rng.random(400) < 1 / (1 + np.exp(-(x[:, 0] - 2000) / 15 + x[:, 1]))).astype(float)
    return x, y, np.arange(400) % 5


@pytest.fixture(scope="module")
def framed(spark, data):
    x, y, fold = data
    rows = [(float(v), *map(float, r), int(f)) for v, r, f in zip(y, x, fold)]
    df = spark.createDataFrame(rows, "y double, a double, b double, c double, d double, fold int").repartition(3)
    return models.model_frame(df, "y", ["a", "b", "c", "d"], ["fold"])


def assert_optimal(x, y, estimates, lam, alpha):
    """The penalized likelihood has no direction of descent."""
    s = x.std(0)
    mu = 1 / (1 + np.exp(-estimates[0] - x @ estimates[1:]))
    assert abs((mu - y).mean()) < 1e-8
    for j in range(x.shape[1]):
        if s[j] < 1e-9:
            assert estimates[j + 1] == 0
            continue
        slope = ((mu - y) * x[:, j]).mean() / s[j] + lam * (1 - alpha) * s[j] * estimates[j + 1]
        if estimates[j + 1] != 0:
            assert abs(slope + lam * alpha * np.sign(estimates[j + 1])) < 1e-7
        else:
            assert abs(slope) <= lam * alpha + 1e-7


@pytest.mark.parametrize("alpha", [1.0, 0.5, 0.0])
def test_whole_path_is_optimal(framed, data, alpha):
    path = penalized.logistic_path(*framed, alpha=alpha, n_penalties=12)
    assert path.error.size == 0 and len(path.estimates) == 12
    for lam, estimates in zip(path.penalties, path.estimates):
        assert_optimal(data[0], data[1], estimates, lam, alpha)
    if alpha:
        assert not path.estimates[0, 1:].any() or np.abs(path.estimates[0, 1:]).max() < 1e-8


def test_folds_equal_separate_fits(framed, data):
    x, y, fold = data
    frame, design = framed
    path = penalized.logistic_path(frame, design, fold_col="fold", folds=5, n_penalties=8)
    expected = np.zeros((5, 8))
    for k in range(5):
        alone = penalized.logistic_path(frame.where(F.col("fold") != k), design, penalties=path.penalties)
        for i, estimates in enumerate(alone.estimates):
            assert_optimal(x[fold != k], y[fold != k], estimates, path.penalties[i], 1.0)
            eta = estimates[0] + x[fold == k] @ estimates[1:]
            expected[k, i] = 2 * np.mean(np.logaddexp(0, eta) - y[fold == k] * eta)
    assert np.allclose(path.error, expected.mean(0), rtol=1e-6)
    assert np.allclose(path.error_spread, expected.std(0) / 2, rtol=1e-4)
    assert path.best == np.argmin(expected.mean(0))


def test_separable_rows_and_one_sided_folds(spark):
    rows = [(float(k > 9), float(k), k % 3) for k in range(20)]
    frame, design = models.model_frame(spark.createDataFrame(rows, "y double, x double, fold int"), "y", ["x"], ["fold"])
    path = penalized.logistic_path(frame, design, fold_col="fold", folds=3, n_penalties=20)
    assert np.isfinite(path.estimates).all() and path.estimates[-1, 1] > path.estimates[1, 1] > 0
    single = frame.withColumn("fold", F.when(F.col("_y") == 1, 0).otherwise(1))
    assert penalized.logistic_path(single, design, fold_col="fold", folds=2, n_penalties=3).error.size == 0
    for wrong in (frame.where("_y = 1"), frame.where("false"), frame.withColumn("_y", F.lit(2.0))):
        with pytest.raises(ValueError, match="logistic"):
            penalized.logistic_path(wrong, design)


def test_likelihood_sums_equal_their_definition():
    """Loss, gradient and information per fit, with far-out predictors and held-out folds."""
    rng = np.random.default_rng(5)
    rows = np.column_stack((rng.integers(0, 3, 700), rng.integers(0, 2, 700), rng.normal(size=(700, 2)) * [1, 40]))
    theta, left_out = rng.normal(size=(8, 3)) * 3, np.array([-1, -1, 0, 0, 1, 1, 2, 2])
    got = penalized._likelihood_sums(rows, np.zeros(2), np.ones(2), theta, left_out).reshape(8, -1)
    z, a, b = np.column_stack((np.ones(700), rows[:, 2:])), *np.triu_indices(3)
    for fit, fold, sums in zip(theta, left_out, got):
        eta, held = z @ fit, rows[:, 0] == fold
        loss, mu = np.logaddexp(0, eta) - rows[:, 1] * eta, np.exp(-np.logaddexp(0, -eta))
        weight = (mu * np.exp(-np.logaddexp(0, eta)))[~held]
        expected = np.r_[loss[held].sum(), loss[~held].sum(), (mu - rows[:, 1])[~held] @ z[~held], weight @ (z[:, a] * z[:, b])[~held]]
        assert np.allclose(sums, expected, rtol=1e-11, atol=1e-9)


def test_largest_penalty_leaves_only_the_intercept(spark):
    for seed in range(3):
        rng = np.random.default_rng(seed)
        rows = [(float(y), float(x), float(z)) for y, x, z in zip(rng.integers(0, 2, 90), rng.normal(size=90), rng.normal(size=90))]
        frame, design = models.model_frame(spark.createDataFrame(rows * 2, "y double, x double, z double"), "y", ["x", "z"])
        path = penalized.logistic_path(frame, design, n_penalties=3)
        assert (path.estimates[0, 1:] == 0).all() and (path.estimates[1, 1:] != 0).any()
