import numpy as np
from pyspark.sql import functions as F
from pyspark.sql.classic.dataframe import DataFrame

from statframe.operators import ordering, ranking
from statframe.operators.ranking import exact_quantiles, value_ranks, with_row_positions


def _type7(a, p):
    a = np.sort(a)
    h = (len(a) - 1) * p
    lo = int(np.floor(h))
    hi = min(lo + 1, len(a) - 1)
    return a[lo] + (h - lo) * (a[hi] - a[lo])


def test_value_ranks_split_groups(spark):
    rng = np.random.default_rng(7)
    rows = [("hot" if i % 3 else None, float(rng.integers(0, 40))) for i in range(600)]
    rows += [("small", 1.0), ("small", 1.0), ("small", 5.0)]
    df = spark.createDataFrame(rows, "g string, v double")
    # Tiny bucket sizes force the value-range split path.
    r = value_ranks(df, "v", ["g"], buckets=8, bucket_rows=5).collect()
    for row in r:
        vals = np.array([v for g, v in rows if g == row["g"]])
        assert row["below"] == int(np.sum(vals < row["v"]))
        assert row["cnt"] == int(np.sum(vals == row["v"]))
        assert row["n"] == len(vals)


def test_exact_quantiles_type7(spark):
    df = spark.createDataFrame([(float(x),) for x in [1, 2, 3, 4, 5, 100]], "v double")
    q = exact_quantiles(df, "v", [0.25, 0.5, 0.75], names=["q1", "med", "q3"]).collect()[0]
    assert (q["q1"], q["med"], q["q3"]) == (2.25, 3.5, 4.75)
    rng = np.random.default_rng(1)
    vals = rng.normal(size=257).round(1)
    df2 = spark.createDataFrame([(float(v), i % 2) for i, v in enumerate(vals)], "v double, g int")
    got = {r["g"]: r for r in exact_quantiles(df2, "v", [0.1, 0.5, 0.9], ["g"]).collect()}
    for g in (0, 1):
        sub = vals[g::2]
        for i, p in enumerate([0.1, 0.5, 0.9]):
            assert abs(got[g][f"q{i}"] - _type7(sub, p)) < 1e-12


def test_row_positions_and_moving_average(spark):
    df = spark.createDataFrame([(i, v) for i, v in enumerate([1.0, 2.0, 4.0, 8.0, 16.0, None, 64.0])],
                               "t int, v double").repartition(3)
    pos = with_row_positions(df, [F.col("t")], "rank").orderBy("rank").collect()
    assert [r["rank"] for r in pos] == list(range(1, 8)) and [r["t"] for r in pos] == list(range(7))
    for w, expected in ((3, [None, 2.333333, 4.666667, 9.333333, None, None, None]),
                        (4, [None, 3.75, 7.5, None, None, None, None])):
        out = ordering.moving_average(df, [F.col("t")], "v", w, block_rows=2).orderBy("t").collect()
        got = [None if r[f"v_ma{w}"] is None else round(r[f"v_ma{w}"], 6) for r in out]
        assert got == expected


def test_sample_is_reproducible(spark):
    df = spark.range(200).withColumn("x", F.col("id") % 7)
    a = sorted(r["id"] for r in ordering.sample_rows(df, 50, 42).collect())
    b = sorted(r["id"] for r in ordering.sample_rows(df.repartition(5), 50, 42).collect())
    assert a == b and len(a) == 50
    assert ordering.sample_rows(df, 500).count() == 200


def test_quantiles_from_brackets_shuffle_few_values(spark):
    rng = np.random.default_rng(5)
    groups = {"wide": rng.normal(size=6000), "tied": rng.integers(0, 3, 5000).astype(float), "few": np.array([2.0, 5.0]),
              None: np.r_[np.zeros(4000), rng.exponential(size=3000)], "one": np.array([7.0])}
    df = spark.createDataFrame([(g, float(v)) for g, values in groups.items() for v in values], "g string, v double").repartition(4)
    probs = [0.0, 0.25, 0.5, 0.75, 0.999, 1.0]
    q = exact_quantiles(df, "v", probs, ["g"], also=[F.max("v").alias("most")], accuracy=200)
    found = {r["g"]: r for r in q.collect()}
    assert found.keys() == groups.keys()
    for g, values in groups.items():
        assert found[g]["n"] == len(values) and found[g]["most"] == values.max()
        for i, p in enumerate(probs):
            assert abs(found[g][f"q{i}"] - _type7(values, p)) < 1e-12
    whole = exact_quantiles(df, "v", [0.5], accuracy=200).collect()
    assert abs(whole[0]["q0"] - _type7(np.concatenate(list(groups.values())), 0.5)) < 1e-12
    assert exact_quantiles(df.where("false"), "v", [0.5], ["g"]).collect() == []


def test_only_bracketed_values_are_kept(spark, monkeypatch):
    kept = []
    monkeypatch.setattr(DataFrame, "checkpoint", lambda self, *a, **k: kept.append(self.persist().count()) or self)
    df = spark.range(100_000).select((F.xxhash64("id") / 2.0 ** 40).alias("v"))
    exact_quantiles(df, "v", [0.25, 0.5, 0.75], accuracy=1000).collect()
    assert len(kept) == 2 and kept[1] < 100_000 * 3 * 10 / 1000


def test_values_of_a_large_group_stay_in_their_tasks(spark, monkeypatch):
    """Per-group values go to the rows, so that no task gets a whole group; very many groups are joined by a shuffle."""
    rows = spark.range(1000).selectExpr("CASE WHEN id % 10 > 0 THEN 'a' END AS g", "id").repartition(7)
    groups = spark.createDataFrame([("a", 1), (None, 2)], "g string, k int").checkpoint()
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")  # as for a table whose size is not known
    try:
        found = ranking.with_group_values(rows, groups, ["g"])
        assert "BroadcastHashJoin" in found._jdf.queryExecution().toString()
        monkeypatch.setattr(ranking, "BROADCAST_GROUPS", 1)
        shuffled = ranking.with_group_values(rows, groups, ["g"])
        assert "SortMergeJoin" in shuffled._jdf.queryExecution().toString()
        for table in (found, shuffled):
            assert {(r.g, r.k): r["count"] for r in table.groupBy("g", "k").count().collect()} == {("a", 1): 900, (None, 2): 100}
    finally:
        spark.conf.unset("spark.sql.autoBroadcastJoinThreshold")
