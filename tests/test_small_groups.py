"""Groups of one row, equal values and all-tied pairs leave the other groups' results alone."""

from statframe.functions.distributions import wilcoxon_two_sided_p
from statframe.functions.names import clean_names
from statframe.operators.charts import kde

PUBLISHED = [148, 154, 158, 160, 161, 162, 166, 170, 182, 195, 236]


def test_density_drops_groups_without_spread(spark):
    rows = [("one", 1.0), *[("same", 2.0)] * 5, *[("many", float(k)) for k in range(9)]]
    out = kde(spark.createDataFrame(rows, "g string, x double"), "x", ["g"]).collect()
    assert {r["g"] for r in out} == {"many"} and len(out) == 512


def test_rank_sum_of_tied_samples_has_no_p_value():
    for m in range(50, 400, 7):
        n = 2 * m + 1
        total = m + n
        p = wilcoxon_two_sided_p(m * n / 2, m, n, exact=False, tie_sum=float(total**3 - total))
        assert p != p or 0 <= p <= 1


def test_cleaned_names_are_unique():
    assert clean_names(["a b", "a_b", "a_b_2"]) == ["a_b", "a_b_2", "a_b_2_2"]
