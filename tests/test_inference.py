import itertools
import math

import numpy as np

from statframe.functions import distributions as dist
from statframe.operators import concordance, describe


def _frame(spark, groups):
    rows = [(g, float(v)) for g, vals in groups.items() for v in vals]
    return spark.createDataFrame(rows, "g string, v double")


def _brute_u(x, y):
    return sum((a > b) + 0.5 * (a == b) for a in x for b in y)


def test_rank_sum_alternatives():
    for exact in (True, False):
        less, greater = (dist.wilcoxon_p(14, 5, 6, exact, 0.0, a) for a in ("less", "greater"))
        assert abs(dist.wilcoxon_p(14, 5, 6, exact) - 2 * min(less, greater)) < 1e-12 and less + greater > 1
    assert dist.wilcoxon_p(15, 5, 6, False) == 1.0


def test_correlations(spark):
    df = spark.createDataFrame([(1.0, 1.0), (2.0, 3.0), (2.0, 2.0), (3.0, 2.0)], "x double, y double")
    assert abs(describe.corr_pearson(df, "x", "y").collect()[0]["estimate"] - 0.5) < 1e-12
    assert abs(describe.corr_spearman(df, "x", "y").collect()[0]["estimate"] - 0.5) < 1e-12
    assert abs(concordance.kendall_tau_b(df, "x", "y").collect()[0]["estimate"] - 0.4) < 1e-12
    const = spark.createDataFrame([(1.0, 1.0), (1.0, 2.0)], "x double, y double")
    assert describe.corr_pearson(const, "x", "y").collect()[0]["estimate"] is None
