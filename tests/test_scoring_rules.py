"""Scoring and banding rules on hand-built readings, with hand-computed answers."""

from __future__ import annotations

import datetime as dt

import pytest

from helpers import month, one, rules_folder, scored
from pulsebands import config as C

SBP, LDL, BMI, EGFR, HBA1C = C.SBP, C.LDL, C.BMI, C.EGFR, C.HBA1C


@pytest.fixture(scope="module")
def rules():
    return rules_folder()


def series(patient, code, values, start=0):
    return [(patient, code, v, month(start + i)) for i, v in enumerate(values)]


# -- the formula cases: exceedance, trend and variance -------------------------------


@pytest.mark.parametrize(
    "patient,code,status,value,expected",
    [
        ("A1", SBP, "NONE", 140, 0.0),
        ("A2", SBP, "NONE", 154, 0.1),
        ("A3", SBP, "NONE", 125, 0.0),
        ("A4", LDL, "ESTABLISHED", 90, 0.164295),
    ],
)
def test_single_reading_exceedance(spark, rules, patient, code, status, value, expected):
    p = scored(spark, rules, [(patient, code, value, month(1))], [(patient, status)])
    row = one(p.monthly_exceedance, patient_id=patient)
    assert row["mean_i_month"] == pytest.approx(expected, abs=1e-5)


@pytest.mark.parametrize(
    "values,trend",
    [((147, 154, 161), "WORSENING"), ((161, 154, 147), "IMPROVING"), ((154, 154, 154), "STABLE")],
)
def test_trend(spark, rules, values, trend):
    p = scored(spark, rules, series("B", SBP, values), [("B", "NONE")])
    row = one(p.marker_scores, patient_id="B")
    assert row["data_tier"] == C.DATA_SUFFICIENT
    assert row["trajectory"] == trend


@pytest.mark.parametrize("values,state", [((141.4, 182, 141.4), "UNSTABLE"), ((154, 154, 154), "STABLE")])
def test_variance(spark, rules, values, state):
    p = scored(spark, rules, series("C", SBP, values), [("C", "NONE")])
    assert one(p.temporal_signals, patient_id="C")["system_variance"] == state


# -- edge cases ----------------------------------------------------------------------


def test_two_readings_one_month(spark, rules):
    p = scored(spark, rules, [("P", SBP, 130, month(0, 3)), ("P", SBP, 150, month(0, 20))], [("P", "NONE")])
    m = one(p.marker_scores, patient_id="P")
    assert (m["data_tier"], m["mean_x"], m["mean_i"]) == (C.DATA_INSUFFICIENT, 140.0, 0.0)
    b = one(p.patient_bands, patient_id="P")
    assert (b["tier_sbp"], b["final_band"], b["status"]) == (1, 2, "SPARSE")
    assert one(p.priority_scores, patient_id="P")["breach_count"] == 0


def test_partial_series(spark, rules):
    p = scored(spark, rules, series("P", SBP, (100, 154)), [("P", "NONE")])
    m = one(p.marker_scores, patient_id="P")
    assert m["data_tier"] == C.PARTIALLY_SUFFICIENT
    assert m["mean_x"] == pytest.approx(127.0)
    assert m["mean_i"] == pytest.approx(0.05)
    assert m["trajectory"] == "WORSENING"
    assert m["variance_score"] == pytest.approx(0.0025)
    b = one(p.patient_bands, patient_id="P")
    assert (b["tier_sbp"], b["final_band"]) == (0, 3)


def test_small_rise_is_worsening_when_partial(spark, rules):
    p = scored(spark, rules, series("P", SBP, (141, 142)), [("P", "NONE")])
    m = one(p.marker_scores, patient_id="P")
    assert m["trajectory_raw"] == pytest.approx(0.007143, abs=1e-6)
    assert m["trajectory"] == "WORSENING"
    t = one(p.temporal_signals, patient_id="P")
    assert t["system_variance"] == "STABLE"
    assert one(p.patient_bands, patient_id="P")["final_band"] == 3


def test_all_acute_series(spark, rules):
    readings = [("P", SBP, 190, month(i), f"E{i}") for i in range(3)]
    encounters = [(f"E{i}", "P", month(i), "inpatient") for i in range(3)]
    p = scored(spark, rules, readings, [("P", "NONE")], encounters)
    m = one(p.marker_scores, patient_id="P")
    assert m["data_tier"] == C.DATA_SUFFICIENT
    assert m["mean_x"] is None and m["mean_i"] is None
    assert p.temporal_signals.count() == 0
    assert "NO_BREACH" in one(p.priority_scores, patient_id="P")["patient_string"]
    b = one(p.patient_bands, patient_id="P")
    assert (b["status"], b["final_band"]) == ("NO_DATA", None)


def test_cap_at_four(spark, rules):
    p = scored(spark, rules, series("P", SBP, (168, 182, 196)), [("P", "NONE")])
    b = one(p.patient_bands, patient_id="P")
    assert (b["tier_sbp"], b["interim_band"], b["final_band"]) == (3, 6, 4)


def test_recent_cvd_floor(spark, rules):
    p = scored(spark, rules, [("P", SBP, 120, month(0))], [("P", "RECENT")])
    b = one(p.patient_bands, patient_id="P")
    assert (b["capped_band"], b["final_band"]) == (1, 2)


def test_bmi_floor_and_worst_text(spark, rules):
    p = scored(spark, rules, [("P", BMI, 36, month(0))], [("P", "NONE")])
    assert "BMI:36.0/25.0 (+44.0%)" in one(p.priority_scores, patient_id="P")["patient_string"]
    b = one(p.patient_bands, patient_id="P")
    assert (b["final_band"], b["band_driver_marker"]) == (3, "BMI")


def test_normal_bmi_defaults_driver(spark, rules):
    p = scored(spark, rules, [("P", BMI, 22, month(0))], [("P", "NONE")])
    b = one(p.patient_bands, patient_id="P")
    assert (b["final_band"], b["band_driver_marker"], b["markers_missing_count"]) == (1, "Systolic BP", 0)


def test_bmi_trend_stays_stable(spark, rules):
    p = scored(spark, rules, series("P", BMI, (26, 30, 34)), [("P", "NONE")])
    assert one(p.marker_scores, patient_id="P")["trajectory"] == "STABLE"
    assert p.temporal_signals.count() == 0
    assert one(p.patient_bands, patient_id="P")["final_band"] == 2


def test_single_egfr_is_no_data(spark, rules):
    p = scored(spark, rules, [("P", EGFR, 25, month(0))], [("P", "NONE")])
    assert one(p.patient_bands, patient_id="P")["status"] == "NO_DATA"


def test_two_low_egfr_readings(spark, rules):
    p = scored(spark, rules, series("P", EGFR, (25, 25)), [("P", "NONE")])
    b = one(p.patient_bands, patient_id="P")
    assert (b["final_band"], b["band_driver_marker"]) == (4, "eGFR")
    assert "NO_BREACH" in one(p.priority_scores, patient_id="P")["patient_string"]


def test_ldl_dead_band_differs_in_holdout(spark, rules):
    p = scored(spark, rules, series("P", LDL, (116, 121.8, 127.6)), [("P", "NONE")])
    assert one(p.marker_scores, patient_id="P")["trajectory"] == "STABLE"
    assert one(p.holdout.marker_scores, patient_id="P")["trajectory"] == "WORSENING"


def test_window_edges(spark, rules):
    days = (dt.date(2025, 4, 5), dt.date(2025, 4, 6), dt.date(2026, 4, 6), dt.date(2026, 4, 7))
    p = scored(spark, rules, [("P", SBP, 150, d) for d in days], [("P", "NONE")])
    assert sorted(r["observation_date"] for r in p.scoring_window.collect()) == [days[1], days[2]]


def test_holdout_cutoff_day(spark, rules):
    cutoff = dt.date(2025, 10, 6)
    on_cutoff = [("E1", "P", cutoff, "inpatient")]
    p = scored(spark, rules, [("P", SBP, 150, cutoff, "E1")], [("P", "NONE")], on_cutoff)
    assert p.holdout.scoring_window.count() == 1
    assert p.outcome_events.count() == 0
    day_after = on_cutoff + [("E2", "P", cutoff + dt.timedelta(days=1), "emergency")]
    p = scored(spark, rules, [("P", SBP, 150, cutoff, "E1")], [("P", "NONE")], day_after)
    assert [r["patient_id"] for r in p.outcome_events.collect()] == ["P"]


def test_partitioning_does_not_change_scores(spark, rules):
    readings = series("X", SBP, (141.4, 182, 141.4)) + series("Y", LDL, (80, 95, 130)) + series("Z", HBA1C, (7.2, 8.1))
    cohort = [("X", "NONE"), ("Y", "ESTABLISHED"), ("Z", "RECENT")]
    before = sorted(tuple(r) for r in scored(spark, rules, readings, cohort).patient_bands.collect())
    old = spark.conf.get("spark.sql.shuffle.partitions")
    spark.conf.set("spark.sql.shuffle.partitions", "1")
    try:
        after = sorted(tuple(r) for r in scored(spark, rules, readings, cohort).patient_bands.collect())
    finally:
        spark.conf.set("spark.sql.shuffle.partitions", old)
    assert before == after


def test_readings_of_any_size_count(spark):
    readings = [("p", C.SBP, 1e13, month(0)), ("p", C.SBP, 140, month(0)), ("p", C.SBP, 150, month(1)), ("q", C.EGFR, -4e300, month(2))]
    p = scored(spark, rules_folder(), readings, [("p", "NONE"), ("q", "NONE")])
    assert p.scoring_window.count() == 4
    means = {r.score_month: r.mean_x_month for r in p.monthly_exceedance.collect()}
    assert means == {"2025-05": (1e13 + 140) / 2, "2025-06": 150.0}
    assert one(p.marker_scores, patient_id="q")["mean_x"] == -4e300
