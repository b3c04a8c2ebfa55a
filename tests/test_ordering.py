"""Moving averages over rows in a total order, cut into blocks."""

import math

import pytest

from statframe.operators import ordering

VALUES = [1.0, 2.0, 4.0, None, 8.0, 16.0, 32.0, 64.0, 128.0, math.nan, 256.0, 512.0, 1024.0, 2048.0, 4096.0]


@pytest.mark.parametrize("block_rows", [2, 3, 7, 1_000_000])
@pytest.mark.parametrize("window", [4, 5])
def test_averages_cross_block_edges(spark, window, block_rows):
    rows = [(i if i < 14 else None, v) for i, v in enumerate(VALUES)]  # the row without a key comes last
    df = spark.createDataFrame(rows[::-1], "k int, v double")
    out = ordering.moving_average(df, ordering.total_order(df, ["k"]), "v", window, "ma", block_rows)
    found = {r["k"]: r["ma"] for r in out.collect()}
    behind, ahead = (window - 1) // 2, window // 2
    assert len(found) == out.count() == len(rows)
    for i, (k, _) in enumerate(rows):
        near = VALUES[max(i - behind, 0):i + ahead + 1]
        whole = len(near) == window and i >= behind and None not in near
        assert found[k] == (pytest.approx(sum(near) / window, nan_ok=True) if whole else None)


def test_rows_reach_their_blocks_without_array_lambdas(spark):
    df = spark.createDataFrame([(1, 1.0)], "k int, v double")
    out = ordering.moving_average(df, ordering.total_order(df, ["k"]), "v")
    assert "lambda" not in out._jdf.queryExecution().optimizedPlan().toString()
