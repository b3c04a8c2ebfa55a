"""Linear and penalized models from Gram-matrix aggregates.

A model needs only p x p sums over the rows (p = design columns), so each
fit pass is one partially aggregated job and the solve happens on the Spark
driver on a feature-sized matrix.  Design columns are centred and scaled by
their own means and standard deviations before the cross-products are
summed, which keeps the Gram matrix well conditioned; estimates and
covariances are mapped back to the original units.  Per-row quantities
(fitted values, residuals, leverage) stay lazy column expressions.
"""

from __future__ import annotations

import math
from collections.abc import Callable, Iterator
from dataclasses import dataclass, field

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from statframe.functions import distributions as dist
from statframe.operators.blocks import add_up_rows, as_matrix

Term = str | tuple[str, ...]
ALIAS_TOL = 1e-10


# ------------------------------------------------------------------ design

@dataclass
class Design:
    """Design columns: names, expressions and the term each column belongs to."""

    names: list[str]
    exprs: list[Column]
    term_of: list[str]
    terms: list[str] = field(default_factory=list)


def _levels(df: DataFrame, col: str, max_levels: int = 10_000) -> list:
    rows = (df.select(col).filter(F.col(col).isNotNull()).distinct().orderBy(col)
            .limit(max_levels + 1).collect())
    if len(rows) > max_levels:
        raise ValueError(f"{col} has more than {max_levels} levels")
    return [r[0] for r in rows]


def dummy_columns(df: DataFrame, col: str, levels: list | None = None) -> list[tuple[str, Column]]:
    """k-1 indicator columns named <col><level>; the first sorted level is the baseline."""
    levels = levels if levels is not None else _levels(df, col)
    return [(f"{col}{lv}", (F.col(col) == F.lit(lv)).cast("double")) for lv in levels[1:]]


def build_design(df: DataFrame, terms: list[Term]) -> Design:
    """Columns for a list of terms; a tuple is an interaction of its members.

    Text columns become treatment-coded indicators (first sorted level as
    baseline); numeric columns enter as they are, so a transformed variable is
    a column added beforehand.  Interaction columns are the products of their
    members' columns, named like ``year:fallFound``.  A text column keeps all
    its levels in an interaction whose other members are no term of their own:
    each level then gets its own slope.  A repeated term counts once.
    """
    levels: dict[str, list] = {}
    variables = list(dict.fromkeys((t,) if isinstance(t, str) else tuple(t) for t in terms))
    known = {frozenset(v) for v in variables}

    def columns_of(var: str, members: tuple[str, ...]) -> list[tuple[str, Column]]:
        if isinstance(df.schema[var].dataType, T.NumericType):
            return [(var, F.col(f"`{var}`").cast("double"))]
        if var not in levels:
            levels[var] = _levels(df, var)
        others = frozenset(members) - {var}
        baseline = [] if others and others not in known else levels[var][:1]
        return [(f"{var}{lv}", (F.col(f"`{var}`") == F.lit(lv)).cast("double"))
                for lv in levels[var] if lv not in baseline]

    names, exprs, term_of, term_names = [], [], [], []
    for members in variables:
        tname = ":".join(members)
        term_names.append(tname)
        combos: list[tuple[str, Column]] = [("", F.lit(1.0))]
        for m in members:
            combos = [((f"{n}:{mn}" if n else mn), e * me) for n, e in combos
                      for mn, me in columns_of(m, members)]
        for n, e in combos:
            names.append(n)
            exprs.append(e)
            term_of.append(tname)
    return Design(names, exprs, term_of, term_names)


def model_frame(df: DataFrame, response: str | Column, terms: list[Term],
                keep: list[str] | tuple = ()) -> tuple[DataFrame, Design]:
    """Complete rows (response and every variable present) with y and the design columns."""
    variables = sorted({v for t in terms for v in ((t,) if isinstance(t, str) else t)})
    y = F.col(response) if isinstance(response, str) else response
    base = df.withColumn("_y", y.cast("double"))
    cond = F.col("_y").isNotNull() & ~F.isnan("_y")
    for v in variables:
        c = F.col(v)
        cond = cond & c.isNotNull()
        if isinstance(df.schema[v].dataType, (T.DoubleType, T.FloatType)):
            cond = cond & ~F.isnan(c)
    complete = base.filter(cond)
    design = build_design(complete, terms)
    frame = complete.select(*keep, "_y", *[e.alias(f"_x{i}") for i, e in enumerate(design.exprs)])
    return frame, design


# ------------------------------------------------------------------ gram

@dataclass
class Gram:
    """Sums over rows of the scaled design [1, z_1..z_p] and y (optionally weighted)."""

    n: float
    mean: np.ndarray   # column means used for centring
    scale: np.ndarray  # column scales (0 marks a constant column)
    g: np.ndarray      # (p+1) x (p+1) Gram of [1, z]
    gy: np.ndarray     # [1, z]' y
    yy: float


def column_moments(frame: DataFrame, p: int, weight: Column | None = None) -> tuple[np.ndarray, np.ndarray, float]:
    w = weight if weight is not None else F.lit(1.0)
    aggs = [F.sum(w).alias("n")]
    for i in range(p):
        x = F.col(f"_x{i}")
        aggs += [F.sum(w * x).alias(f"s{i}"), F.sum(w * x * x).alias(f"q{i}")]
    r = frame.agg(*aggs).collect()[0]
    n = float(r["n"] or 0.0)
    mean = np.array([r[f"s{i}"] / n if n else 0.0 for i in range(p)])
    var = np.array([max(r[f"q{i}"] / n - mean[i] ** 2, 0.0) if n else 0.0 for i in range(p)])
    scale = np.sqrt(var)
    # A column whose spread is lost to rounding relative to its size is constant.
    rel = np.array([scale[i] / max(abs(mean[i]), 1e-300) for i in range(p)])
    scale[(scale == 0) | (rel < 1e-12)] = 0.0
    return mean, scale, n


def scaled_rows(rows: np.ndarray, mean: np.ndarray, scale: np.ndarray) -> np.ndarray:
    """[1, z] with z = (x - mean)/scale for rows of [y, x]; constant columns become 0."""
    z = np.ones_like(rows)
    z[:, 1:] = np.where(scale > 0, (rows[:, 1:] - mean) / np.where(scale > 0, scale, 1.0), 0.0)
    return z


def gram(frame: DataFrame, p: int, mean: np.ndarray, scale: np.ndarray) -> Gram:
    """All cross-products of [1, z, y] with z = (x - mean)/scale, by one matrix product per batch of rows."""
    def products(rows: np.ndarray) -> np.ndarray:
        full = np.column_stack([scaled_rows(rows, mean, scale), rows[:, 0]])
        return (full.T @ full).ravel()

    sums = add_up_rows(frame.select("_y", *[f"_x{i}" for i in range(p)]), products, (p + 2) ** 2).reshape(p + 2, p + 2)
    return Gram(float(sums[0, 0]), mean, scale, sums[:-1, :-1], sums[:-1, -1], float(sums[-1, -1]))


def sequential_cholesky(g: np.ndarray, gy: np.ndarray, yy: float):
    """Cholesky of the Gram matrix in column order, skipping aliased columns.

    A column is aliased when its squared norm after projection on the kept
    earlier columns falls below ``ALIAS_TOL`` of its own.  Returns (kept mask,
    R over kept columns, r_y = R^-T X'y, rss); the squares of r_y are the
    sequential (Type I) sums of squares of the kept columns in order.
    """
    m = g.shape[0]
    kept: list[int] = []
    R = np.zeros((0, 0))
    ry = np.zeros(0)
    for j in range(m):
        if g[j, j] <= 0:
            continue
        u = np.linalg.solve(R.T, g[kept, j]) if kept else np.zeros(0)
        d = g[j, j] - float(u @ u)
        if d <= ALIAS_TOL * g[j, j]:
            continue
        q = len(kept)
        grown = np.zeros((q + 1, q + 1))
        grown[:q, :q] = R
        grown[:q, q] = u
        grown[q, q] = math.sqrt(d)
        R = grown
        ry = np.append(ry, (gy[j] - float(u @ ry)) / math.sqrt(d))
        kept.append(j)
    mask = np.zeros(m, dtype=bool)
    mask[kept] = True
    rss = yy - float(ry @ ry)
    return mask, R, ry, max(rss, 0.0)


@dataclass
class LinearFit:
    """Least-squares fit: coefficients in original units with their covariance."""

    names: list[str]             # "(Intercept)" then design names
    term_of: list[str]
    beta: np.ndarray             # nan for aliased columns
    cov: np.ndarray              # covariance of beta (nan rows for aliased)
    kept: np.ndarray
    n: float
    rss: float
    tss: float
    seq_ss: np.ndarray           # sequential SS per column (0 for aliased)
    mean: np.ndarray
    scale: np.ndarray
    xtx_inv_scaled: np.ndarray   # inverse Gram over kept scaled columns

    @property
    def rank(self) -> int:
        return int(self.kept.sum())

    @property
    def df_residual(self) -> float:
        return self.n - self.rank

    @property
    def sigma2(self) -> float:
        return self.rss / self.df_residual if self.df_residual > 0 else float("nan")


def _unscale(theta: np.ndarray, cov_s: np.ndarray, mean: np.ndarray, scale: np.ndarray,
             kept: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Map coefficients on [1, z] to coefficients on [1, x] (z = (x - mean)/scale)."""
    m = len(theta)
    A = np.zeros((m, m))
    A[0, 0] = 1.0
    for j in range(1, m):
        if scale[j - 1] > 0:
            A[j, j] = 1.0 / scale[j - 1]
            A[0, j] = -mean[j - 1] / scale[j - 1]
    th = np.where(kept, theta, 0.0)
    beta = A @ th
    cov = A @ cov_s @ A.T
    beta[~kept] = np.nan
    cov[~kept, :] = np.nan
    cov[:, ~kept] = np.nan
    return beta, cov


def fit_linear(frame: DataFrame, design: Design) -> LinearFit:
    """Ordinary least squares with aliased columns detected in term order."""
    p = len(design.names)
    mean, scale, _ = column_moments(frame, p)
    gm = gram(frame, p, mean, scale)
    mask, R, ry, rss = sequential_cholesky(gm.g, gm.gy, gm.yy)
    kept_idx = np.where(mask)[0]
    Rinv = np.linalg.inv(R)
    theta_k = Rinv @ ry
    inv_k = Rinv @ Rinv.T
    m = p + 1
    theta = np.zeros(m)
    theta[kept_idx] = theta_k
    inv_s = np.zeros((m, m))
    inv_s[np.ix_(kept_idx, kept_idx)] = inv_k
    seq = np.zeros(m)
    seq[kept_idx] = ry ** 2
    ybar = gm.gy[0] / gm.n
    tss = gm.yy - gm.n * ybar * ybar
    fit = LinearFit(["(Intercept)"] + design.names, ["(Intercept)"] + design.term_of,
                    np.zeros(m), np.zeros((m, m)), mask, gm.n, rss, tss, seq, mean, scale, inv_s)
    beta, cov = _unscale(theta, inv_s * fit.sigma2, mean, scale, mask)
    fit.beta, fit.cov = beta, cov
    return fit


def coefficient_table(fit_names: list[str], beta: np.ndarray, cov: np.ndarray, df_resid: float | None,
                      spark, extra: dict | None = None) -> DataFrame:
    """term, estimate, std_error, statistic, p_value (t on df_resid, or normal when None)."""
    rows = []
    for j, name in enumerate(fit_names):
        b = beta[j]
        if np.isnan(b):
            rows.append((name, None, None, None, None))
            continue
        se = math.sqrt(cov[j, j]) if cov[j, j] >= 0 else float("nan")
        stat = b / se if se > 0 else float("nan")
        if df_resid is None:
            p = 2.0 * dist.normal_sf(abs(stat))
        else:
            p = dist.t_two_sided_p(stat, df_resid) if df_resid > 0 else float("nan")
        rows.append((name, float(b), float(se), float(stat), float(p)))
    schema = "term string, estimate double, std_error double, statistic double, p_value double"
    out = spark.createDataFrame(rows, schema)
    for k, v in (extra or {}).items():
        out = out.withColumn(k, F.lit(v))
    return out


def linear_predictor(fit_beta: np.ndarray, design: Design) -> Column:
    eta = F.lit(float(fit_beta[0]))
    for j in range(len(design.names)):
        b = fit_beta[j + 1]
        if not np.isnan(b):
            eta = eta + F.lit(float(b)) * F.col(f"_x{j}")
    return eta


def matrix_root(matrix: np.ndarray) -> np.ndarray:
    """R with R R' = M for a positive semidefinite M, so that c' M c is the squared length of c' R."""
    used = np.flatnonzero(np.diag(matrix) > 0)
    root = np.zeros((len(matrix), len(used)))
    if len(used):
        sizes, axes = np.linalg.eigh(matrix[np.ix_(used, used)])
        root[used] = axes * np.sqrt(np.maximum(sizes, 0.0))
    return root


def with_row_values(frame: DataFrame, p: int, keep: list[str], names: list[str],
                    measure: Callable[[np.ndarray], list[np.ndarray]]) -> DataFrame:
    """``keep``, the response ``_y`` and the doubles ``names`` that ``measure`` gives for rows of [y, x].

    NumPy works through whole batches.  As Spark expressions, wide designs and nested formulas grow into code too
    long for the JVM to compile, which then takes many times longer.
    """
    rows = frame.select(*keep, "_y", *[f"_x{i}" for i in range(p)])
    first = len(keep)

    def per_batch(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            if batch.num_rows:
                found = [pa.array(values) for values in measure(as_matrix(batch, first))]
                yield pa.RecordBatch.from_arrays([*batch.columns[:first + 1], *found], [*keep, "_y", *names])

    schema = T.StructType([T.StructField(f.name, f.dataType) for f in rows.schema.fields[:first + 1]]
                          + [T.StructField(name, T.DoubleType()) for name in names])
    return rows.mapInArrow(per_batch, schema)


def diagnostics(frame: DataFrame, fit: LinearFit, design: Design, keep: list[str]) -> DataFrame:
    """Per row: fitted, residual, leverage, standardized residual, sqrt(|r|), Cook's distance.

    Leverage h = z' (Z'Z)^-1 z takes the small inverse over the kept scaled
    columns to the rows.
    """
    root, beta = matrix_root(fit.xtx_inv_scaled), np.nan_to_num(fit.beta)
    s = math.sqrt(fit.sigma2)
    rank = fit.rank

    def measure(rows: np.ndarray) -> list[np.ndarray]:
        fitted = beta[0] + rows[:, 1:] @ beta[1:]
        return [fitted, rows[:, 0] - fitted, ((scaled_rows(rows, fit.mean, fit.scale) @ root) ** 2).sum(1)]

    out = with_row_values(frame, len(design.names), keep, ["fitted", "residual", "leverage"], measure)
    # A row with leverage 1 fits itself; its standardized residual is undefined.
    free = F.when(F.col("leverage") < 1 - 1e-12, 1 - F.col("leverage"))
    r = F.col("residual") / (F.lit(s) * F.sqrt(free))
    out = out.withColumn("std_residual", r)
    return out.select(*keep, "fitted", "residual", "std_residual",
                      F.sqrt(F.abs("std_residual")).alias("sqrt_abs_r"), "leverage",
                      (F.col("std_residual") ** 2 * F.col("leverage")
                       / (F.lit(float(rank)) * free)).alias("cooks"))


def sequential_anova(fit: LinearFit, spark) -> DataFrame:
    """Type I ANOVA rows per term (in model order) then Residuals; 0-df terms are absent."""
    order: list[str] = []
    for t in fit.term_of[1:]:
        if t not in order:
            order.append(t)
    dfres = fit.df_residual
    msr = fit.rss / dfres if dfres > 0 else None
    rows = []
    for t in order:
        idx = [j for j, tt in enumerate(fit.term_of) if tt == t and j > 0 and fit.kept[j]]
        if not idx:
            continue
        ss = float(np.sum(fit.seq_ss[idx]))
        dft = len(idx)
        ms = ss / dft
        f = ms / msr if msr else None
        p = dist.f_upper_p(f, dft, dfres) if f is not None else None
        rows.append((t, dft, ss, float(ms), None if f is None else float(f), p))
    rows.append(("Residuals", int(dfres), float(fit.rss), None if msr is None else float(msr), None, None))
    return spark.createDataFrame(
        rows, "term string, df bigint, sumsq double, meansq double, statistic double, p_value double")


def fit_summary(fit: LinearFit, spark) -> DataFrame:
    """Deviances, their df, dispersion, AIC and iterations of a least-squares fit."""
    n, p = fit.n, fit.rank
    dev = fit.rss
    aic = n * (math.log(2 * math.pi * dev / n) + 1) + 2 * (p + 1)
    return spark.createDataFrame(
        [(float(fit.tss), int(n - 1), float(dev), int(n - p), float(dev / (n - p)), float(aic), 2)],
        "null_deviance double, df_null bigint, deviance double, df_residual bigint, "
        "dispersion double, aic double, iterations int")


# ------------------------------------------------------------------ penalized

def soft(x: float, t: float) -> float:
    return math.copysign(max(abs(x) - t, 0.0), x)


def elastic_net_cd(G: np.ndarray, c: np.ndarray, n: float, lam: float, alpha: float,
                   b0: np.ndarray | None = None, tol: float = 1e-13, max_sweeps: int = 100_000,
                   y_sd: float = 1.0) -> np.ndarray:
    """Minimize (1/2n)||yc - Zb||^2 + lam(alpha|b|_1 + (1-alpha)/(2 y_sd) |b|^2).

    With ``y_sd`` the response's standard deviation, a change of its unit
    rescales the fit at the equally rescaled penalty.

    G = Z'Z and c = Z'yc over centred standardized columns, so the cost does
    not depend on the row count.  Coordinate descent finds the active set;
    the solution on that set is then solved exactly and accepted when it
    satisfies the optimality (KKT) conditions.
    """
    p = len(c)
    b = np.zeros(p) if b0 is None else b0.copy()
    diag = np.diag(G) / n
    l1, l2 = lam * alpha, lam * (1 - alpha) / (y_sd or 1.0)
    for sweep in range(max_sweeps):
        delta = 0.0
        for j in range(p):
            if diag[j] <= 0:
                continue
            rho = (c[j] - G[j] @ b + G[j, j] * b[j]) / n
            new = soft(rho, l1) / (diag[j] + l2)
            delta = max(delta, abs(new - b[j]) * math.sqrt(diag[j]))
            b[j] = new
        if delta < tol:
            break
        if sweep % 10 == 9:
            exact = _active_set_solution(G, c, n, l1, l2, b)
            if exact is not None:
                return exact
    else:
        raise ValueError(f"elastic net: not converged after {max_sweeps} sweeps at penalty {lam}")
    return b


def _active_set_solution(G, c, n, l1, l2, b):
    """Exact minimizer if the current support and signs are the optimal ones, else None."""
    active = np.where(b != 0)[0]
    sol = np.zeros(len(c))
    if len(active):
        sgn = np.sign(b[active])
        A = G[np.ix_(active, active)] / n + l2 * np.eye(len(active))
        try:
            sol[active] = np.linalg.solve(A, c[active] / n - l1 * sgn)
        except np.linalg.LinAlgError:
            return None
        if np.any(np.sign(sol[active]) != sgn):
            return None
    grad = (c - G @ sol) / n
    inactive = np.setdiff1d(np.arange(len(c)), active)
    if np.any(np.abs(grad[inactive]) > l1 * (1 + 1e-9) + 1e-15):
        return None
    return sol


@dataclass
class RawSums:
    """Uncentred sums of a design block: n, x, xx', xy, y, yy."""

    n: float
    sx: np.ndarray
    sxx: np.ndarray
    sxy: np.ndarray
    sy: float
    syy: float

    def __add__(self, o: "RawSums") -> "RawSums":
        return RawSums(self.n + o.n, self.sx + o.sx, self.sxx + o.sxx, self.sxy + o.sxy,
                       self.sy + o.sy, self.syy + o.syy)

    def __sub__(self, o: "RawSums") -> "RawSums":
        return RawSums(self.n - o.n, self.sx - o.sx, self.sxx - o.sxx, self.sxy - o.sxy,
                       self.sy - o.sy, self.syy - o.syy)


def raw_sums(frame: DataFrame, p: int, by: str | None = None, shift: np.ndarray | None = None,
             yshift: float = 0.0) -> dict:
    """Raw sums per group (one aggregate).  Values are shifted first to keep sums small."""
    shift = shift if shift is not None else np.zeros(p)
    x = [F.col(f"_x{i}") - F.lit(float(shift[i])) for i in range(p)]
    y = F.col("_y") - F.lit(float(yshift))
    aggs = [F.count(F.lit(1)).alias("n"), F.sum(y).alias("sy"), F.sum(y * y).alias("syy")]
    for i in range(p):
        aggs += [F.sum(x[i]).alias(f"sx{i}"), F.sum(x[i] * y).alias(f"sxy{i}")]
        for j in range(i, p):
            aggs.append(F.sum(x[i] * x[j]).alias(f"sxx{i}_{j}"))
    rows = (frame.groupBy(by).agg(*aggs) if by else frame.agg(*aggs)).collect()
    out = {}
    for r in rows:
        sxx = np.zeros((p, p))
        for i in range(p):
            for j in range(i, p):
                sxx[i, j] = sxx[j, i] = r[f"sxx{i}_{j}"]
        out[r[by] if by else None] = RawSums(float(r["n"]), np.array([r[f"sx{i}"] for i in range(p)], float),
                                             sxx, np.array([r[f"sxy{i}"] for i in range(p)], float),
                                             float(r["sy"]), float(r["syy"]))
    return out


def standardized_problem(s: RawSums):
    """Gram and cross-products of columns centred and divided by their standard deviation (divisor n), from raw sums."""
    mu = s.sx / s.n
    ybar = s.sy / s.n
    C = s.sxx - s.n * np.outer(mu, mu)
    cy = s.sxy - s.n * mu * ybar
    sd = np.sqrt(np.maximum(np.diag(C), 0.0) / s.n)
    safe = np.where(sd > 0, sd, 1.0)
    G = C / np.outer(safe, safe)
    c = cy / safe
    G[sd == 0, :] = 0.0
    G[:, sd == 0] = 0.0
    c[sd == 0] = 0.0
    return G, c, mu, ybar, sd


def to_original(b: np.ndarray, mu: np.ndarray, ybar: float, sd: np.ndarray) -> tuple[float, np.ndarray]:
    beta = np.where(sd > 0, b / np.where(sd > 0, sd, 1.0), 0.0)
    return ybar - float(mu @ beta), beta


def squared_error(s: RawSums, b0: float, beta: np.ndarray) -> float:
    """Sum of (y - b0 - x'beta)^2 over the rows summarized by raw sums."""
    return (s.syy - 2 * b0 * s.sy - 2 * beta @ s.sxy + s.n * b0 * b0 + 2 * b0 * (beta @ s.sx)
            + beta @ s.sxx @ beta)
