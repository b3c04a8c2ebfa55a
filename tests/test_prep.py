import math

from pyspark.sql import functions as F

from statframe.functions.names import changed_names, clean_names
from statframe.functions.rules import Rule, label_by_rules
from statframe.operators import describe, prep

# The six ordered class rules of the catalogue, as configuration.
RULES = [
    Rule("Iron", ("IRON", "I[A-D]B", "II[A-E]", "III[A-D]B", "IVA", "IVB"),
         ("STONY", "PALLASITE", "MESOSIDERITE")),
    Rule("Stony-Iron", ("PALLASITE", "MESOSIDERITE", "STONY-IRON")),
    Rule("Chondrite (Ordinary)", ("^(H|L|LL)", "ORDINARY", "OC")),
    Rule("Chondrite (Carbonaceous)", ("^C(I|M|O|V|K|R|B|H)", "CARBONACEOUS")),
    Rule("Chondrite (Enstatite)", ("^E(H|L)", "ENSTATITE")),
    Rule("Achondrite", ("AUBRITE", "UREILITE", "HOWARDITE", "EUCRITE", "DIOGENITE", "ANGRITE", "LUNAR",
                        "MARTIAN", "ACAPULCOITE", "LODRANITE", "WINONAITE", "BRACHINITE", "ACHONDRITE")),
]


def test_rule_labels(spark):
    cases = {"Iron, IIAB": "Iron", "Stony-Iron": "Stony-Iron", "Pallasite": "Stony-Iron",
             "L6": "Chondrite (Ordinary)", "h5": "Chondrite (Ordinary)", "Relict OC": "Chondrite (Ordinary)",
             "Howardite": "Chondrite (Ordinary)", "Lunar": "Chondrite (Ordinary)",
             "CM2": "Chondrite (Carbonaceous)", "EH4": "Chondrite (Enstatite)", "Eucrite": "Achondrite",
             "R3": "Stony (Other/Ungrouped)", "C2-ung": "Stony (Other/Ungrouped)", None: "Unknown",
             " L6": "Stony (Other/Ungrouped)"}
    df = spark.createDataFrame([(k,) for k in cases], "c string")
    got = {r["c"]: r["t"] for r in df.select("c", label_by_rules(F.col("c"), RULES).alias("t")).collect()}
    assert got == cases


def test_clean_names():
    names = ["name", "mass (g)", "GeoLocation", "50% done", "#items", "a b", "a_b", "recclass"]
    assert clean_names(names) == ["name", "mass_g", "geo_location", "x50_percent_done", "number_items",
                                  "a_b", "a_b_2", "recclass"]
    assert changed_names(["name", "mass (g)", "GeoLocation"]) == [("mass (g)", "mass_g"),
                                                                   ("GeoLocation", "geo_location")]


def test_log10_transform_and_zero_filter(spark):
    df = spark.createDataFrame([(100.0,), (0.0,), (-1.0,), (None,)], "x double")
    got = [r[0] for r in df.select(prep.transform_column(F.col("x"), "log10")).collect()]
    assert got[0] == 2.0 and got[1] == float("-inf") and math.isnan(got[2]) and got[3] is None
    df2 = spark.createDataFrame([(1.0,), (0.0,), (None,), (float("nan"),), (-2.0,), (-0.0,)], "x double")
    assert sorted(r[0] for r in prep.drop_zeros(df2, ["x", "unknown"]).collect()) == [-2.0, 1.0]


def test_select_and_filters(spark):
    df = spark.createDataFrame([("a", 1, 1.0), ("b", None, float("nan")), (None, 3, 2.0)],
                               "g string, n int, v double")
    assert prep.select_columns(df, ["v", "nope", "g"]).columns == ["v", "g"]
    assert prep.select_columns(df, ["nope"]).columns == ["g", "n", "v"]
    assert prep.select_numeric(df).columns == ["n", "v"]
    assert prep.drop_missing(df, ["n", "v", "zz"]).count() == 2
    assert prep.filter_range(df, "n", 2, None).count() == 1
    assert prep.filter_value(df, "n", "1.0").count() == 1
    assert prep.filter_value(df, "g", "a", keep=False).count() == 1  # null key drops either way
    assert prep.filter_expr(df, "").count() == 3
    assert prep.filter_expr(df, "n >= 1 AND g = 'a'").count() == 1


def test_top_groups_and_frequency(spark):
    vals = ["a"] * 3 + ["b"] * 2 + ["c"] * 2 + [None] * 2 + ["d"]
    df = spark.createDataFrame([(v,) for v in vals], "g string")
    top2 = [r["g"] for r in describe.top_groups(df, "g", top_n=2).collect()]
    assert top2 == ["a", "b"]
    rows, kept = describe.filter_by_frequency(df, "g", None, 2)
    assert sorted(kept.select("g").collect(), key=lambda r: (r[0] is None, r[0])) == \
        [("a",), ("b",), ("c",), (None,)]
    assert rows.count() == 9
    allrows, _ = describe.filter_by_frequency(df, "g")
    assert allrows.count() == 10
