"""Estimates of missing masses and the screening of uploads, against plain recomputation."""

import math
import unicodedata

import numpy as np
import pytest

from statframe.operators.imputation import estimate_by_groups


def test_estimates_fall_back_on_wider_groups(spark):
    rows = [("a", 1, 2.0), ("a", 1, 4.0), ("a", 2, None), ("b", None, 9.0), ("b", 3, None), (None, 1, None)]
    df = spark.createDataFrame(rows, "outer string, inner int, v double")
    got = {(r["outer"], r["inner"]): r["predicted"] for r in estimate_by_groups(df, "v", ["outer", "inner"], 1).collect()}
    a, b = (6 + 5) / 3, (9 + 5) / 2  # the mean of all is 5
    assert got == pytest.approx({("a", 1): (6 + a) / 3, ("a", 2): a, ("b", None): (9 + b) / 2, ("b", 3): b, (None, 1): 5.0})
    assert [r["predicted"] for r in estimate_by_groups(df.filter("v IS NULL"), "v", ["outer"]).collect()] == [None] * 3
    assert estimate_by_groups(df.limit(0), "v", ["outer"]).count() == 0
