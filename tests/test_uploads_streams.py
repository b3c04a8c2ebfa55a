from pyspark.sql import functions as F

from statframe.session import output_path


def test_dedup_replay_and_later_batches(spark):
    from statframe.streaming import dedup
    rows = [("a", 1, "2020-01-01 00:00:00"), ("a", 1, "2020-01-01 00:00:00"), ("b", 1, "2021-01-01 00:00:00"),
            ("c", 2, "2020-01-01 00:00:00")]
    df = spark.createDataFrame(rows, "name string, id bigint, submitted_at string") \
        .withColumn("submitted_at", F.to_timestamp("submitted_at"))
    path = output_path(spark, "test_dedup")
    dedup.append_new(df, path, 0)
    dedup.append_new(df, path, 0)  # a replay of batch 0 replaces its own output
    dedup.append_new(df.filter("id = 2"), path, 1)  # a later batch repeating a stored row adds nothing
    got = sorted((r["name"], r["id"]) for r in dedup.read_deduplicated(spark, path, ["name", "id"]).collect())
    assert got == [("a", 1), ("b", 1), ("c", 2)]


def test_csv_round_trip(spark):
    from statframe.sources import csv
    # Awkward text made up for the test: commas, quotes, a line break, accents, padding.
    rows = [('Alpha, "the first"', 1, 1.5), ("line\nbreak", 2, None), (" Émile ", 3, float("nan")),
            (None, 4, -0.0), ("", 5, 1e-300)]
    df = spark.createDataFrame(rows, "name string, id bigint, v double")
    path = output_path(spark, "test_csv")
    csv.write_csv(df, path)
    back = csv.read_csv(spark, path, df.schema)
    got = sorted(back.collect(), key=lambda r: r["id"])
    assert [r["name"] for r in got][:3] == ['Alpha, "the first"', "line\nbreak", " Émile "]
    assert got[3]["name"] is None and got[1]["v"] is None and got[2]["v"] != got[2]["v"]
    assert got[4]["v"] == 1e-300
