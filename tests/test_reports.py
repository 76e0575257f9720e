"""Report helpers on hand-built rows (patient ids made up for the tests)."""

from __future__ import annotations

from pulsebands.operators import reports as R


def _summary(spark):
    ids = [f"ab{i:02d}-X" for i in range(15)] + ["zz-AB", "other"]
    return spark.createDataFrame([(i, 1, "NONE") for i in ids], "patient_id string, final_band int, cvd_status string")


def test_search_is_case_insensitive_and_limited(spark):
    hits = [r["patient_id"] for r in R.patient_search(_summary(spark), "  AB ").collect()]
    assert len(hits) == 10
    assert hits == sorted(hits) and hits[0] == "ab00-X"


def test_short_search_finds_nothing(spark):
    assert R.patient_search(_summary(spark), " a ").count() == 0
    assert R.patient_search(_summary(spark), "").count() == 0


def test_band_distribution_shares(spark):
    bands = spark.createDataFrame([(1,), (1,), (2,), (4,), (None,)], "final_band int")
    rows = {r["final_band"]: (r["n"], r["pct"]) for r in R.band_distribution(bands).collect()}
    assert rows == {1: (2, 50.0), 2: (1, 25.0), 4: (1, 25.0)}
