"""Distribution tails and quantiles for test statistics.

Two kinds of helper live here:

* Column expressions (``*_col``) evaluate tail probabilities on the cluster
  through the special functions that ship with Spark (commons-math3), so
  results with many rows (one per group pair, say) stay distributed.
* Plain Python scalars for the few one-row finishes that need an inverse or
  an exact small-sample law (t quantiles, the Kolmogorov and Wilcoxon laws,
  Royston's Shapiro-Wilk constants).  They act on summaries, never on rows.
"""

from __future__ import annotations

import math

import numpy as np
import pandas as pd
from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import pandas_udf
from pyspark.sql.types import DoubleType

_ERF = "org.apache.commons.math3.special.Erf"
_BETA = "org.apache.commons.math3.special.Beta"
_GAMMA = "org.apache.commons.math3.special.Gamma"
_GAMMA = "org.apache.commons.math3.special.Gamma"


def _reflect(cls: str, method: str, *args: Column) -> Column:
    return F.call_function("reflect", F.lit(cls), F.lit(method), *args).cast("double")


def normal_sf_col(z: Column) -> Column:
    """P(Z > z) for a standard normal."""
    return F.lit(0.5) * _reflect(_ERF, "erfc", z.cast("double") / F.lit(math.sqrt(2.0)))


def normal_two_sided_p_col(z: Column) -> Column:
    return _reflect(_ERF, "erfc", F.abs(z.cast("double")) / F.lit(math.sqrt(2.0)))


def t_two_sided_p_col(t: Column, df: Column) -> Column:
    """Two-sided Student t p-value: I_{df/(df+t^2)}(df/2, 1/2)."""
    t = t.cast("double")
    df = df.cast("double")
    x = df / (df + t * t)
    return F.when(t.isNull() | df.isNull() | (df <= 0), F.lit(None).cast("double")) \
        .otherwise(_reflect(_BETA, "regularizedBeta", x, df / 2.0, F.lit(0.5)))


def f_upper_p_col(f: Column, d1: Column, d2: Column) -> Column:
    """P(F > f) on (d1, d2) degrees of freedom: I_{d2/(d2+d1 f)}(d2/2, d1/2)."""
    f = f.cast("double")
    d1 = d1.cast("double")
    d2 = d2.cast("double")
    x = d2 / (d2 + d1 * f)
    return F.when(f.isNull() | (d1 <= 0) | (d2 <= 0), F.lit(None).cast("double")) \
        .otherwise(_reflect(_BETA, "regularizedBeta", x, d2 / 2.0, d1 / 2.0))


def chi_square_upper_p_col(x: Column, df: Column) -> Column:
    """P(X > x) of a chi-square variable: Q(df/2, x/2)."""
    x, df = x.cast("double"), df.cast("double")
    return F.when(x.isNotNull() & (df > 0), _reflect(_GAMMA, "regularizedGammaQ", df / 2.0, x / 2.0))


# ---------------------------------------------------------------- scalars

def normal_cdf(z: float) -> float:
    return 0.5 * math.erfc(-z / math.sqrt(2.0))


def normal_sf(z: float) -> float:
    return 0.5 * math.erfc(z / math.sqrt(2.0))


# Wichura (1988) AS 241 PPND16 coefficients, in published order.
_A = [3.3871328727963666080e0, 1.3314166789178437745e2, 1.9715909503065514427e3,
      1.3731693765509461125e4, 4.5921953931549871457e4, 6.7265770927008700853e4,
      3.3430575583588128105e4, 2.5090809287301226727e3]
_B = [1.0, 4.2313330701600911252e1, 6.8718700749205790830e2, 5.3941960214247511077e3,
      2.1213794301586595867e4, 3.9307895800092710610e4, 2.8729085735721942674e4,
      5.2264952788528545610e3]
_C = [1.42343711074968357734e0, 4.63033784615654529590e0, 5.76949722146069140550e0,
      3.64784832476320460504e0, 1.27045825245236838258e0, 2.41780725177450611770e-1,
      2.27238449892691845833e-2, 7.74545014278341407640e-4]
_D = [1.0, 2.05319162663775882187e0, 1.67638483018380384940e0, 6.89767334985100004550e-1,
      1.48103976427480074590e-1, 1.51986665636164571966e-2, 5.47593808499534494600e-4,
      1.05075007164441684324e-9]
_E = [6.65790464350110377720e0, 5.46378491116411436990e0, 1.78482653991729133580e0,
      2.96560571828504891230e-1, 2.65321895265761230930e-2, 1.24266094738807843860e-3,
      2.71155556874348757815e-5, 2.01033439929228813265e-7]
_F = [1.0, 5.99832206555887937690e-1, 1.36929880922735805310e-1, 1.48753612908506148525e-2,
      7.86869131145613259100e-4, 1.84631831751005468180e-5, 1.42151175831644588870e-7,
      2.04426310338993978564e-15]


def _poly(c, x):
    out = np.zeros_like(x)
    for coef in reversed(c):
        out = out * x + coef
    return out


def normal_quantile_array(p) -> np.ndarray:
    """Inverse standard normal CDF, vectorized (AS 241, about 1e-16 relative)."""
    p = np.asarray(p, dtype=float)
    q = p - 0.5
    out = np.full(p.shape, np.nan)
    central = np.abs(q) <= 0.425
    r = 0.180625 - q[central] ** 2
    out[central] = q[central] * _poly(_A, r) / _poly(_B, r)
    tail = ~central & (p > 0) & (p < 1)
    r = np.where(q[tail] < 0, p[tail], 1.0 - p[tail])
    r = np.sqrt(-np.log(r))
    near = r <= 5.0
    val = np.where(near, _poly(_C, r - 1.6) / _poly(_D, r - 1.6),
                   _poly(_E, r - 5.0) / _poly(_F, r - 5.0))
    out[tail] = np.where(q[tail] < 0, -val, val)
    out[p == 0] = -np.inf
    out[p == 1] = np.inf
    return out


def normal_quantile(p: float) -> float:
    return float(normal_quantile_array(np.array([p]))[0])


@pandas_udf(DoubleType())
def normal_quantile_udf(p: pd.Series) -> pd.Series:
    """Inverse normal CDF over Arrow batches."""
    return pd.Series(normal_quantile_array(p.to_numpy(dtype=float, na_value=np.nan)))


@pandas_udf(DoubleType())
def normal_cdf_udf(z: pd.Series) -> pd.Series:
    """P(Z <= z) for a standard normal, per Arrow batch."""
    return pd.Series(0.5 * np.fromiter(map(math.erfc, z.to_numpy() / -math.sqrt(2)), float, len(z)))


def _betacf(a: float, b: float, x: float) -> float:
    """Continued fraction for the incomplete beta (modified Lentz)."""
    tiny = 1e-300
    qab, qap, qam = a + b, a + 1.0, a - 1.0
    c, d = 1.0, 1.0 - qab * x / qap
    d = 1.0 / (d if abs(d) > tiny else tiny)
    h = d
    for m in range(1, 10000):
        m2 = 2 * m
        aa = m * (b - m) * x / ((qam + m2) * (a + m2))
        d = 1.0 + aa * d
        d = 1.0 / (d if abs(d) > tiny else tiny)
        c = 1.0 + aa / c
        c = c if abs(c) > tiny else tiny
        h *= d * c
        aa = -(a + m) * (qab + m) * x / ((a + m2) * (qap + m2))
        d = 1.0 + aa * d
        d = 1.0 / (d if abs(d) > tiny else tiny)
        c = 1.0 + aa / c
        c = c if abs(c) > tiny else tiny
        delta = d * c
        h *= delta
        if abs(delta - 1.0) < 1e-16:
            break
    return h


def reg_beta(x: float, a: float, b: float) -> float:
    """Regularized incomplete beta I_x(a, b)."""
    if x <= 0:
        return 0.0
    if x >= 1:
        return 1.0
    lbt = math.lgamma(a + b) - math.lgamma(a) - math.lgamma(b) + a * math.log(x) + b * math.log1p(-x)
    if x < (a + 1.0) / (a + b + 2.0):
        return math.exp(lbt) * _betacf(a, b, x) / a
    return 1.0 - math.exp(lbt) * _betacf(b, a, 1.0 - x) / b


def t_cdf(t: float, df: float) -> float:
    if math.isinf(df):
        return normal_cdf(t)
    tail = 0.5 * reg_beta(df / (df + t * t), df / 2.0, 0.5)
    return 1.0 - tail if t > 0 else tail


def t_two_sided_p(t: float, df: float) -> float:
    return reg_beta(df / (df + t * t), df / 2.0, 0.5)


def t_quantile(p: float, df: float) -> float:
    """Inverse t CDF by bisection on the CDF (monotone, robust)."""
    if p <= 0:
        return -math.inf
    if p >= 1:
        return math.inf
    lo, hi = -1.0, 1.0
    while t_cdf(lo, df) > p:
        lo *= 2
    while t_cdf(hi, df) < p:
        hi *= 2
    for _ in range(200):
        mid = 0.5 * (lo + hi)
        if t_cdf(mid, df) < p:
            lo = mid
        else:
            hi = mid
        if hi - lo < 1e-14 * max(1.0, abs(mid)):
            break
    return 0.5 * (lo + hi)


def f_upper_p(f: float, d1: float, d2: float) -> float:
    return reg_beta(d2 / (d2 + d1 * f), d2 / 2.0, d1 / 2.0)


def kolmogorov_sf(x: float) -> float:
    """P(K > x) for the limiting Kolmogorov distribution of sqrt(n)·D."""
    if x <= 0:
        return 1.0
    if x < 1.0:
        # Jacobi-theta form converges fast for small x.
        k = np.arange(1, 60)
        z = -(math.pi ** 2) / (8.0 * x * x)
        cdf = math.sqrt(2.0 * math.pi) / x * float(np.sum(np.exp((2 * k - 1) ** 2 * z)))
        return max(0.0, min(1.0, 1.0 - cdf))
    k = np.arange(1, 101)
    terms = 2.0 * ((-1.0) ** (k - 1)) * np.exp(-2.0 * k * k * x * x)
    return max(0.0, min(1.0, float(np.sum(terms))))


def kolmogorov_exact_cdf(n: int, d: float) -> float:
    """P(D_n < d) for the two-sided one-sample statistic (Marsaglia, Tsang and Wang 2003)."""
    k = int(n * d) + 1
    m = 2 * k - 1
    h = k - n * d
    H = np.zeros((m, m))
    for i in range(m):
        for j in range(m):
            if i - j + 1 >= 0:
                H[i, j] = 1.0
    for i in range(m):
        H[i, 0] -= h ** (i + 1)
        H[m - 1, i] -= h ** (m - i)
    H[m - 1, 0] += (2 * h - 1) ** m if 2 * h - 1 > 0 else 0.0
    for i in range(m):
        for j in range(m):
            if i - j + 1 > 0:
                H[i, j] /= math.factorial(i - j + 1)
    power, expo = _matrix_power(H, n, k)
    s = power[k - 1, k - 1]
    # n!/n^n * s, computed in logs with the accumulated power-of-ten scale
    if s <= 0:
        return 0.0
    log_val = math.lgamma(n + 1) - n * math.log(n) + math.log(s) + expo * math.log(10)
    return max(0.0, min(1.0, math.exp(log_val)))


def _matrix_power(a: np.ndarray, n: int, k: int) -> tuple[np.ndarray, int]:
    """a**n with a power-of-ten exponent kept aside to avoid overflow."""
    if n == 1:
        return a.copy(), 0
    half, e = _matrix_power(a, n // 2, k)
    out = half @ half
    e *= 2
    if n % 2:
        out = a @ out
    if out[k - 1, k - 1] > 1e140:
        out *= 1e-140
        e += 140
    return out, e


def wilcoxon_exact_cdf(w: float, m: int, n: int) -> float:
    """P(W <= w) for the rank-sum statistic W in [0, m·n] with no ties."""
    counts = _wilcoxon_counts(m, n)
    total = counts.sum()
    idx = int(math.floor(w + 1e-9))
    if idx < 0:
        return 0.0
    return float(counts[: idx + 1].sum() / total)


def _wilcoxon_counts(m: int, n: int) -> np.ndarray:
    """Number of arrangements giving each W = 0..m·n (Mann-Whitney recursion)."""
    # f[j][k] = arrangements of j first-group and k second-group values; built by
    # generating-function products (q-binomial coefficient).
    poly = np.zeros(m * n + 1, dtype=object)
    poly[0] = 1
    # Gaussian binomial [m+n choose m]_q as a polynomial
    coeffs = [1]
    for i in range(1, m + 1):
        # multiply by (1 - q^(n+i)) / (1 - q^i)
        num = coeffs + [0] * (n + i)
        for k in range(len(coeffs) - 1, -1, -1):
            num[k + n + i] -= coeffs[k]
        # divide by (1 - q^i)
        out = [0] * (len(num) - i)
        for k in range(len(out)):
            out[k] = num[k] + (out[k - i] if k >= i else 0)
        coeffs = out[: m * n + 1] if len(out) > m * n + 1 else out
    arr = np.array(coeffs + [0] * (m * n + 1 - len(coeffs)), dtype=float)
    return arr[: m * n + 1]


def wilcoxon_p(w: float, m: int, n: int, exact: bool, tie_sum: float = 0.0,
               alternative: str = "two.sided") -> float:
    """Rank-sum p-value: exact law, or normal with continuity and tie corrections.

    ``greater`` is small when the first group's values (m of them) are the larger
    ones.  NaN when all values are equal.
    """
    above = w - m * n / 2.0
    if alternative == "two.sided":
        one_sided = wilcoxon_p(w, m, n, exact, tie_sum, "greater" if above > 0 else "less")
        return one_sided if math.isnan(one_sided) else min(1.0, 2.0 * one_sided)
    if alternative == "less":  # the law of W is symmetric about m n / 2
        w, above = m * n - w, -above
    if exact:
        return wilcoxon_exact_cdf(m * n - w, m, n)
    N = m + n
    sigma = math.sqrt(max(0.0, m * n / 12.0 * ((N + 1) - tie_sum / (N * (N - 1)))))  # rounding can take it below zero
    return normal_sf((above - 0.5) / sigma) if sigma > 0 else math.nan


def wilcoxon_two_sided_p(w: float, m: int, n: int, exact: bool, tie_sum: float = 0.0) -> float:
    """Two-sided :func:`wilcoxon_p`."""
    return wilcoxon_p(w, m, n, exact, tie_sum)
