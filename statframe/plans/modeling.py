"""Scenario models: drivers of log mass, ANOVA, GLMs and penalized fits."""

from __future__ import annotations

import math

import numpy as np
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from statframe.functions.distributions import normal_quantile_udf
from statframe.operators import glm, models, penalized
from statframe.operators.describe import union_all
from statframe.operators.group_effects import adjusted_group_means
from statframe.operators.ranking import with_row_positions
from statframe.plans.common import prepared, write_and_read
from statframe.session import ensure_checkpoint_dir, output_path

# mass_g_log10 ~ year*fall + reclat*fall, in model-matrix term order.
DRIVER_TERMS = ["year", "fall", "reclat", ("year", "fall"), ("fall", "reclat")]
PENALIZED_TERMS = ["year", "fall", "reclat", ("year", "fall")]
ROW_KEY = ["id", "submitted_at"]
FACTORIAL_TERMS = ["fall", "scientific_type", ("fall", "scientific_type")]


def _driver_fit(spark: SparkSession, data_dir: str, keep=("id", "submitted_at")):
    frame, design = models.model_frame(prepared(spark, data_dir), "mass_g_log10", DRIVER_TERMS, list(keep))
    return frame, design, models.fit_linear(frame, design)


def mass_year_drivers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Least squares of log mass on year, fall, latitude and their interactions with fall."""
    _, _, fit = _driver_fit(spark, data_dir)
    return models.coefficient_table(fit.names, fit.beta, fit.cov, fit.df_residual, spark)


def glm_fit_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Deviances, dispersion and AIC of the drivers model."""
    _, _, fit = _driver_fit(spark, data_dir)
    return models.fit_summary(fit, spark)


def mass_model_diagnostics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per-row fitted values, residuals, leverage and Cook's distance of the drivers model."""
    frame, design, fit = _driver_fit(spark, data_dir)
    return models.diagnostics(frame, fit, design, ["id", "submitted_at"])


def qq_points(df: DataFrame, col: str) -> DataFrame:
    """Sorted values against normal quantiles (i - a)/(n + 1 - 2a), a = 3/8 for n <= 10 else 1/2."""
    ensure_checkpoint_dir(df.sparkSession)
    # Counting and sorting read the values three times; computing them may take a model's whole design.
    data = df.select(F.col(col).alias("sample")).filter(F.col("sample").isNotNull() & ~F.isnan("sample")).checkpoint()
    n = data.count()
    a = 0.375 if n <= 10 else 0.5
    ranked = with_row_positions(data, [F.col("sample").asc()], "i")
    p = (F.col("i") - F.lit(a)) / F.lit(n + 1 - 2 * a)
    return ranked.select("i", normal_quantile_udf(p).alias("theoretical"), "sample")


def residual_qq_points(spark: SparkSession, data_dir: str) -> DataFrame:
    """Normal Q-Q points of the drivers model's standardized residuals."""
    return qq_points(mass_model_diagnostics(spark, data_dir), "std_residual")


def _factorial_fit(df: DataFrame):
    frame, design = models.model_frame(df, "mass_g_log10", FACTORIAL_TERMS, ROW_KEY)
    return frame, design, models.fit_linear(frame, design)


def mass_factorial_anova(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sequential ANOVA of log mass by fall, scientific type and their interaction."""
    return models.sequential_anova(_factorial_fit(prepared(spark, data_dir))[2], spark)


def mass_factorial_diagnostics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per-row fitted values, residuals and leverage of the factorial ANOVA, to judge its assumptions."""
    frame, design, fit = _factorial_fit(prepared(spark, data_dir))
    return models.diagnostics(frame, fit, design, ROW_KEY)


def mass_year_curve(spark: SparkSession, data_dir: str) -> DataFrame:
    """Does the fall in mass level off?  A curved year trend and a latitude slope for each fall group."""
    df = prepared(spark, data_dir).withColumn("I(year^2)", F.col("year").cast("double") ** 2)
    frame, design = models.model_frame(df, "mass_g_log10",
                                       ["fall", "year", "I(year^2)", ("fall", "year"), ("fall", "reclat")])
    fit = models.fit_linear(frame, design)
    return models.coefficient_table(fit.names, fit.beta, fit.cov, fit.df_residual, spark)


def _found_frame(df: DataFrame):
    """Found (1) or seen to fall (0), on year, latitude and log mass."""
    return models.model_frame(df.filter(F.col("fall").isin("Found", "Fell")), (F.col("fall") == "Found").cast("double"),
                              ["year", "reclat", "mass_g_log10"], ROW_KEY)


def _mass_frame(df: DataFrame):
    """Mass in grams on year and fall group."""
    return models.model_frame(df.filter(F.col("mass_g") > 0), "mass_g", ["year", "fall"], ROW_KEY)


def _yearly_frame(df: DataFrame):
    """Landings of each year and fall group that occurs, on year with a slope per group."""
    yearly = df.groupBy("year", "fall").count()
    return models.model_frame(yearly, "count", ["year", "fall", ("year", "fall")])


# Which rows each family of generalized linear model is fitted on.
GLM_FRAMES = {"binomial": _found_frame, "poisson": _yearly_frame, "quasipoisson": _yearly_frame,
              "gamma": _mass_frame, "inverse.gaussian": _mass_frame}


def _glm_coefficients(spark: SparkSession, data_dir: str, families: list[str]) -> DataFrame:
    frame, design = GLM_FRAMES[families[0]](prepared(spark, data_dir))
    return union_all([glm.coefficients(glm.fit_glm(frame, design, family), spark) for family in families])


def fall_logistic_model(spark: SparkSession, data_dir: str) -> DataFrame:
    """Logistic regression of Found (vs Fell) on year, latitude and log mass."""
    return _glm_coefficients(spark, data_dir, ["binomial"]).drop("family")


def mass_gamma_model(spark: SparkSession, data_dir: str) -> DataFrame:
    """Gamma (inverse link) and inverse Gaussian (1/mu^2 link) models of mass on year and fall."""
    return _glm_coefficients(spark, data_dir, ["gamma", "inverse.gaussian"])


def yearly_landing_rate(spark: SparkSession, data_dir: str) -> DataFrame:
    """How fast yearly landings grow among falls and finds: Poisson and quasi-Poisson fits of yearly counts."""
    return _glm_coefficients(spark, data_dir, ["poisson", "quasipoisson"])


def found_share_trend(spark: SparkSession, data_dir: str) -> DataFrame:
    """How fast the share of finds grows: binomial and quasi-binomial regression of yearly shares on year."""
    df = prepared(spark, data_dir).filter(F.col("fall").isin("Found", "Fell"))
    frame, design = models.model_frame(df, (F.col("fall") == "Found").cast("double"), ["year"], ["year"])
    fit = glm.fit_glm(frame, design, "binomial")
    return union_all([glm.coefficients(fit, spark),
                      glm.coefficients(glm.with_grouped_dispersion(frame, fit, ["year"]), spark)])


def class_mass_adjusted(spark: SparkSession, data_dir: str) -> DataFrame:
    """How heavy every class is at average year, latitude and kind of discovery, with its standard error."""
    df = prepared(spark, data_dir).withColumn("fallFound", (F.col("fall") == "Found").cast("double"))
    frame, design = models.model_frame(df, "mass_g_log10", ["year", "fallFound", "reclat", ("year", "fallFound")], ["recclass"])
    return adjusted_group_means(frame, design, "recclass")


def glm_family_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Deviances, dispersion and AIC of the logistic, count and mass models, one row per family."""
    return glm.summaries([glm.fit_glm(*build(prepared(spark, data_dir)), family) for family, build in GLM_FRAMES.items()],
                         spark)


def glm_family_diagnostics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Which landings the logistic and mass models fit badly, and which sway them: one row per family and landing."""
    parts = []
    for family in ("binomial", "gamma", "inverse.gaussian"):
        frame, design = GLM_FRAMES[family](prepared(spark, data_dir))
        parts.append(glm.diagnostics(frame, glm.fit_glm(frame, design, family), ROW_KEY))
    return union_all(parts)


def model_qq_points(spark: SparkSession, data_dir: str) -> DataFrame:
    """Do residuals look normal?  Quantile points of the two-factor analysis of variance and of each mass and fall model.

    Rows that all but fit themselves (leverage above 0.999) say nothing about that and are left out.  The prepared
    columns are written once, in shared storage, as every model reads them several times.
    """
    df = prepared(spark, data_dir).select(*ROW_KEY, "fall", "scientific_type", "year", "reclat", "mass_g", "mass_g_log10")
    df = write_and_read(df, output_path(spark, "model_qq_points"))
    frame, design, fit = _factorial_fit(df)
    points = {"anova": _residual_points(models.diagnostics(frame, fit, design, []))}
    for family in ("binomial", "gamma", "inverse.gaussian"):
        frame, design = GLM_FRAMES[family](df)
        points[family] = _residual_points(glm.diagnostics(frame, glm.fit_glm(frame, design, family), []))
    return union_all([rows.select(F.lit(model).alias("model"), "*") for model, rows in points.items()])


def _residual_points(rows: DataFrame) -> DataFrame:
    return qq_points(rows.filter("leverage <= 0.999"), "std_residual")


PENALTIES = {"lasso": 1.0, "ridge": 0.0, "elastic_net": 0.5}


def mass_penalized_regression(spark: SparkSession, data_dir: str, lam: float = 0.01) -> DataFrame:
    """Lasso, ridge and elastic-net fits of log mass at a fixed penalty, in original units."""
    frame, design = models.model_frame(prepared(spark, data_dir), "mass_g_log10", PENALIZED_TERMS)
    s = models.raw_sums(frame, len(design.names))[None]
    G, c, mu, ybar, sd = models.standardized_problem(s)
    y_sd = math.sqrt(max(s.syy / s.n - ybar ** 2, 0.0))
    rows = []
    for name, alpha in PENALTIES.items():
        b = models.elastic_net_cd(G, c, s.n, lam, alpha, y_sd=y_sd)
        b0, beta = models.to_original(b, mu, ybar, sd)
        rows.append((name, "(Intercept)", float(b0)))
        rows += [(name, t, float(v)) for t, v in zip(design.names, beta)]
    return spark.createDataFrame(rows, "model string, term string, estimate double")


def _lasso_cv(spark: SparkSession, data_dir: str, folds: int = 10, n_lambda: int = 100,
              alpha: float = 1.0):
    frame, design = models.model_frame(prepared(spark, data_dir), "mass_g_log10", PENALIZED_TERMS,
                                       ["id", "submitted_at"])
    p = len(design.names)
    # Copies share (id, submitted_at), so they always land in the same fold.
    frame = frame.withColumn("_fold", F.pmod(F.xxhash64("id", "submitted_at"), F.lit(folds)))
    per_fold = models.raw_sums(frame, p, by="_fold")
    total = None
    for s in per_fold.values():
        total = s if total is None else total + s
    G, c, mu, ybar, sd = models.standardized_problem(total)
    lam_max = float(np.max(np.abs(c))) / (total.n * alpha)
    ratio = 1e-4 if total.n > p else 1e-2
    lams = [lam_max * ratio ** (i / (n_lambda - 1)) for i in range(n_lambda)]
    errors = np.zeros((len(per_fold), n_lambda))
    sizes = np.zeros(len(per_fold))
    for fi, (k, held) in enumerate(sorted(per_fold.items())):
        train = total - held
        Gt, ct, mut, ybt, sdt = models.standardized_problem(train)
        b = np.zeros(p)
        sizes[fi] = held.n
        for li, lam in enumerate(lams):
            b = models.elastic_net_cd(Gt, ct, train.n, lam, alpha, b0=b)
            b0, beta = models.to_original(b, mut, ybt, sdt)
            errors[fi, li] = models.squared_error(held, b0, beta) / held.n
    w = sizes / sizes.sum()
    cvm = w @ errors
    cvsd = np.sqrt((w @ (errors - cvm) ** 2) / (len(per_fold) - 1))
    best = int(np.argmin(cvm))
    path = []
    b = np.zeros(p)
    for li, lam in enumerate(lams):
        b = models.elastic_net_cd(G, c, total.n, lam, alpha, b0=b)
        path.append(b.copy())
    return design, lams, cvm, cvsd, best, path, (mu, ybar, sd)


def mass_lasso_cross_validated(spark: SparkSession, data_dir: str) -> DataFrame:
    """10-fold cross-validated lasso path: error per penalty and the best penalty flagged.

    Each fold's rows are summarized once (one grouped aggregate of raw
    cross-products); every fold's training problem is the total minus that
    fold, so the whole 100-penalty path costs one scan of the data.
    """
    design, lams, cvm, cvsd, best, path, _ = _lasso_cv(spark, data_dir)
    rows = [(float(lam), float(cvm[i]), float(cvsd[i]), int(np.count_nonzero(path[i])), i == best)
            for i, lam in enumerate(lams)]
    return spark.createDataFrame(rows, "lambda double, mean_error double, std_error double, "
                                       "n_nonzero int, is_best boolean")


def lasso_selected_coefficients(spark: SparkSession, data_dir: str) -> DataFrame:
    """Non-zero coefficients of the lasso at the cross-validated best penalty, largest first."""
    design, lams, cvm, cvsd, best, path, (mu, ybar, sd) = _lasso_cv(spark, data_dir)
    b0, beta = models.to_original(path[best], mu, ybar, sd)
    rows = [("(Intercept)", float(b0))] + [(t, float(v)) for t, v in zip(design.names, beta) if v != 0]
    rows.sort(key=lambda r: -abs(r[1]))
    return spark.createDataFrame(rows, "term string, estimate double").withColumn(
        "lambda", F.lit(float(lams[best])))


# What may tell finds from observed falls.
FOUND_TERMS = ["year", "reclat", "reclong", "mass_g_log10", "scientific_type"]


def _found_path(spark: SparkSession, data_dir: str, **options) -> penalized.LogisticPath:
    """Penalized logistic fits of Found (1) against Fell (0)."""
    df = prepared(spark, data_dir).filter(F.col("fall").isin("Found", "Fell"))
    frame, design = models.model_frame(df, (F.col("fall") == "Found").cast("double"), FOUND_TERMS, ROW_KEY)
    # Copies share (id, submitted_at), so they always land in the same fold.
    frame = frame.withColumn("_fold", F.pmod(F.xxhash64(*ROW_KEY), F.lit(10)))
    return penalized.logistic_path(frame, design, **options)


def fall_penalized_regression(spark: SparkSession, data_dir: str, lam: float = 0.01) -> DataFrame:
    """Lasso, ridge and elastic-net logistic fits of finds against falls at a fixed penalty, as log odds."""
    rows = []
    for name, alpha in PENALTIES.items():
        path = _found_path(spark, data_dir, alpha=alpha, penalties=[lam])
        rows += [(name, term, float(v)) for term, v in zip(path.names, path.estimates[0])]
    return spark.createDataFrame(rows, "model string, term string, estimate double")


def fall_logistic_cross_validated(spark: SparkSession, data_dir: str) -> DataFrame:
    """How well the logistic lasso tells held-out finds from falls: error per penalty, best penalty flagged."""
    path = _found_path(spark, data_dir, fold_col="_fold")
    rows = [(float(lam), float(path.error[i]), float(path.error_spread[i]),
             int(np.count_nonzero(path.estimates[i, 1:])), i == path.best) for i, lam in enumerate(path.penalties)]
    return spark.createDataFrame(rows, "lambda double, mean_deviance double, std_error double, "
                                       "n_nonzero int, is_best boolean")


def fall_logistic_lasso(spark: SparkSession, data_dir: str) -> DataFrame:
    """What tells finds from observed falls: non-zero log odds at the cross-validated best penalty, largest first."""
    path = _found_path(spark, data_dir, fold_col="_fold")
    rows = [(term, float(v), float(path.penalties[path.best]))
            for term, v in zip(path.names, path.estimates[path.best]) if v != 0 or term == "(Intercept)"]
    rows.sort(key=lambda r: -abs(r[1]))
    return spark.createDataFrame(rows, "term string, estimate double, lambda double")
