import math

import numpy as np
import pytest
from pyspark.sql import functions as F

from statframe.operators import models
from statframe.plans import modeling
from statframe.plans.common import prepared

REGRESSION = [(1., 1., "a"), (3., 2., "a"), (4., 3., "a"), (2., 1., "b"), (6., 2., "b"), (9., 3., "b"),
              (14., 4., "b")]


def _fit(spark, terms):
    df = spark.createDataFrame(REGRESSION, "y double, x double, g string")
    frame, design = models.model_frame(df, "y", terms)
    return frame, design


def test_least_squares_and_anova(spark):
    frame, design = _fit(spark, ["x", "g", ("x", "g")])
    fit = models.fit_linear(frame, design)
    assert fit.names == ["(Intercept)", "x", "gb", "x:gb"]
    assert np.allclose(fit.beta, [-1 / 3, 1.5, -5 / 3, 2.4], atol=1e-9)
    assert np.allclose(np.sqrt(np.diag(fit.cov)), [0.821020, 0.380058, 1.052334, 0.449691], atol=1e-6)
    anova = {r["term"]: r["sumsq"] for r in models.sequential_anova(fit, spark).collect()}
    assert np.allclose([anova["x"], anova["g"], anova["x:g"], anova["Residuals"]],
                       [97.098901, 19.520147, 8.228571, 0.866667], atol=1e-6)
    s = models.fit_summary(fit, spark).collect()[0]
    assert abs(s["deviance"] - 0.866667) < 1e-6 and abs(s["null_deviance"] - 125.714286) < 1e-6
    assert abs(s["aic"] - 15.242063) < 1e-6
    lev = [r["leverage"] for r in models.diagnostics(frame, fit, design, []).collect()]
    assert np.allclose(sorted(lev), sorted([0.833333, 0.333333, 0.833333, 0.7, 0.3, 0.3, 0.7]), atol=1e-6)
    assert abs(sum(lev) - 4) < 1e-9


def test_aliased_column(spark):
    df = spark.createDataFrame([(1., 1., 2.), (2., 2., 4.), (4., 3., 6.)], "y double, a double, b double")
    frame, design = models.model_frame(df, "y", ["a", "b"])
    fit = models.fit_linear(frame, design)
    assert np.isnan(fit.beta[2]) and not np.isnan(fit.beta[1])


def test_interaction_without_main_effect_keeps_all_levels(spark):
    frame, design = _fit(spark, ["g", ("g", "x"), ("g", "x")])
    assert design.names == ["gb", "ga:x", "gb:x"]
    assert np.allclose(models.fit_linear(frame, design).beta, [-1 / 3, -5 / 3, 1.5, 3.9], atol=1e-9)


def test_elastic_net_optimality(spark):
    frame, design = _fit(spark, ["x", "g", ("x", "g")])
    s = models.raw_sums(frame, 3)[None]
    G, c, mu, ybar, sd = models.standardized_problem(s)
    for alpha in (1.0, 0.5, 0.0):
        lam = 0.5
        b = models.elastic_net_cd(G, c, s.n, lam, alpha)
        grad = (c - G @ b) / s.n - lam * (1 - alpha) * b
        for j in range(3):
            if b[j] != 0:
                assert abs(grad[j] - lam * alpha * np.sign(b[j])) < 1e-9
            else:
                assert abs(grad[j]) <= lam * alpha + 1e-9
    # one standardized feature: the lasso is a soft threshold of the OLS slope
    frame1, _ = _fit(spark, ["x"])
    s1 = models.raw_sums(frame1, 1)[None]
    G1, c1, *_ = models.standardized_problem(s1)
    b1 = models.elastic_net_cd(G1, c1, s1.n, 0.3, 1.0)
    assert abs(b1[0] - models.soft(c1[0] / s1.n, 0.3) / (G1[0, 0] / s1.n)) < 1e-12


def test_factorial_diagnostics_fit_the_cell_means(spark, data_root):
    folder = f"{data_root}/odd"
    cells = prepared(spark, folder).groupBy("fall", "scientific_type").agg(F.avg("mass_g_log10").alias("mean"))
    means = np.array(sorted(r["mean"] for r in cells.collect()))
    rows = modeling.mass_factorial_diagnostics(spark, folder).select("fitted", "leverage", "std_residual").collect()
    assert abs(sum(r["leverage"] for r in rows) - len(means)) < 1e-6
    fitted = np.array([r["fitted"] for r in rows])
    assert np.abs(fitted[:, None] - means).min(1).max() < 1e-8
    assert all(r["std_residual"] is not None for r in rows if r["leverage"] < 0.999)


def test_penalized_regression_minimizes_its_objective(spark, data_root):
    folder = f"{data_root}/sf0.001"
    rows = prepared(spark, folder).where("NOT isnan(mass_g_log10)").select("mass_g_log10", "year", "fall", "reclat").collect()
    y = np.array([r[0] for r in rows])
    found = np.array([r[2] == "Found" for r in rows], float)
    year = np.array([r[1] for r in rows], float)
    x = np.column_stack([year, found, [r[3] for r in rows], year * found])
    s, z = x.std(0), (x - x.mean(0)) / x.std(0)
    fits = {}
    for r in modeling.mass_penalized_regression(spark, folder).collect():
        fits.setdefault(r["model"], {})[r["term"]] = r["estimate"]
    ridge = np.linalg.solve(z.T @ z / len(y) + 0.01 / y.std() * np.eye(4), z.T @ (y - y.mean()) / len(y)) / s
    terms = ["year", "fallFound", "reclat", "year:fallFound"]
    assert np.allclose([fits["ridge"][t] for t in terms], ridge, rtol=1e-6)
    for model, alpha in modeling.PENALTIES.items():
        b = np.array([fits[model][t] for t in terms])
        left = y - fits[model]["(Intercept)"] - x @ b
        pull = z.T @ left / len(y) - 0.01 * (1 - alpha) / y.std() * b * s
        assert abs(left.mean()) < 1e-8
        assert np.where(b != 0, np.abs(pull - 0.01 * alpha * np.sign(b)), np.maximum(np.abs(pull) - 0.01 * alpha, 0)).max() < 1e-7


def test_logistic_lasso_jobs(spark, data_root):
    folder = f"{data_root}/sf0.001"
    path = modeling.fall_logistic_cross_validated(spark, folder).collect()
    best = min(path, key=lambda r: (r["mean_deviance"], -r["lambda"]))
    assert len(path) == 100 and [r["lambda"] for r in path if r["is_best"]] == [best["lambda"]]
    kept = modeling.fall_logistic_lasso(spark, folder).collect()
    assert {r["lambda"] for r in kept} == {best["lambda"]} and len(kept) - 1 == best["n_nonzero"]
    assert [abs(r["estimate"]) for r in kept] == sorted((abs(r["estimate"]) for r in kept), reverse=True)
    fixed = modeling.fall_penalized_regression(spark, folder).collect()
    assert {r["model"] for r in fixed} == set(modeling.PENALTIES)
    assert all(r["estimate"] != 0 for r in fixed if r["model"] == "ridge")


def test_leverage_of_a_wide_model(spark):
    rng = np.random.default_rng(4)
    x = rng.normal(size=(300, 45))
    names = [f"x{i}" for i in range(45)]
    df = spark.createDataFrame([(float(r[0] + rng.normal()), *map(float, r)) for r in x], ["y", *names])
    frame, design = models.model_frame(df, "y", names)
    found = models.diagnostics(frame, models.fit_linear(frame, design), design, []).select("leverage").collect()
    full = np.column_stack((np.ones(300), x))
    hat = np.einsum("ij,jk,ik->i", full, np.linalg.inv(full.T @ full), full)
    assert np.allclose(sorted(r[0] for r in found), sorted(hat), atol=1e-10)


def test_quantile_points_of_each_model(spark, data_root):
    folder = f"{data_root}/odd"
    points = modeling.model_qq_points(spark, folder).toPandas()
    assert set(points["model"]) == {"anova", "binomial", "gamma", "inverse.gaussian"}
    rows = modeling.mass_factorial_diagnostics(spark, folder).where("leverage <= 0.999").toPandas()
    for model, part in points.groupby("model"):
        part = part.sort_values("i")
        assert list(part["i"]) == list(range(1, len(part) + 1)) and part["sample"].is_monotonic_increasing
        assert np.allclose(part["theoretical"], -part["theoretical"][::-1].to_numpy(), atol=1e-9)
        if model == "anova":
            assert np.allclose(part["sample"], np.sort(rows["std_residual"]))


def test_residual_points_compute_each_value_once(spark):
    computed = spark.sparkContext.accumulator(0)

    def count(batches):
        for batch in batches:
            computed.add(batch.num_rows)
            yield batch

    df = spark.range(0, 1000, 1, 4).selectExpr("double((id * 7919) % 1000) AS r").mapInArrow(count, "r double")
    points = modeling.qq_points(df, "r").orderBy("i").collect()
    assert [p["sample"] for p in points] == list(map(float, range(1000)))
    assert computed.value == 1000


def test_diagnostics_of_a_full_factorial_design(spark):
    df = spark.range(400).selectExpr("double(id % 7 + id % 5 * id % 3) AS y", "concat('g', id % 5) AS g", "concat('h', id % 4) AS h")
    frame, design = models.model_frame(df, "y", ["g", "h", ("g", "h")], ["g"])
    fit = models.fit_linear(frame, design)
    rows = models.diagnostics(frame, fit, design, ["g"])
    data = df.toPandas()
    cells = data.groupby(["g", "h"])["y"]
    expected = sorted(zip(data["g"], cells.transform("mean"), 1 / cells.transform("size")))
    found = sorted((r["g"], r["fitted"], r["leverage"]) for r in rows.collect())
    assert [r[0] for r in found] == [r[0] for r in expected]
    assert np.allclose([r[1:] for r in found], [r[1:] for r in expected])
