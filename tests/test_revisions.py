"""Revised records: which rows are compared, and what counts as a change."""

from datetime import datetime, timedelta

import pytest

from statframe.plans import catalogue

SCHEMA = """name string, id bigint, nametype string, recclass string, mass_g double, fall string, year int,
  reclat double, reclong double, geo_location string, submitted_at timestamp_ntz"""
AT = datetime(2020, 1, 1)


def submission(id, name="a", mass=1.0, fall="Fell", days=0):
    return name, id, "Valid", None, mass, fall, 1990, None, None, None, None if days is None else AT + timedelta(days)


REVISED = [submission(1), submission(1, mass=None, days=1), submission(1, mass=None, days=1),
           submission(2), submission(2),
           submission(None), submission(None, name="b", days=2),
           submission(3, days=None), submission(3, fall="Found", days=None),
           submission(4, mass=float("nan")), submission(4, mass=float("nan"), days=3)]
EXPECTED = {(1, 2, AT, AT + timedelta(1), ("mass_g",)), (None, 2, AT, AT + timedelta(2), ("name",)),
            (3, 2, None, None, ("fall",)), (4, 2, AT, AT + timedelta(3), ())}


@pytest.mark.parametrize("single", [0, 50])
def test_only_rows_of_repeated_ids_are_compared(spark, tmp_path, single):
    rows = REVISED + [submission(100 + i) for i in range(single)]
    spark.createDataFrame(rows, SCHEMA).write.parquet(str(tmp_path / "landings.parquet"))
    found = catalogue.record_revisions(spark, str(tmp_path))
    assert {(r["id"], r["n_versions"], r["first_submitted"], r["last_submitted"], tuple(r["changed"])) for r in found.collect()} == EXPECTED
    plan = found._jdf.queryExecution().optimizedPlan().toString()
    assert plan.count("Aggregate") == 2
    assert ("Join" in plan.rpartition("Aggregate")[2]) == (single > 0)


def test_no_submissions_no_revisions(spark, tmp_path):
    spark.createDataFrame([], SCHEMA).write.parquet(str(tmp_path / "landings.parquet"))
    assert catalogue.record_revisions(spark, str(tmp_path)).count() == 0
