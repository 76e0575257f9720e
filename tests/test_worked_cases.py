"""Cohort, cleaning and back-test rules on cases worked out by hand; all rows are made up for the tests."""

from __future__ import annotations

import datetime as dt
import os

import pytest
from helpers import one, rules_folder, scored

from pulsebands import config as C
from pulsebands.operators import backtest as V
from pulsebands.operators import clean as CL
from pulsebands.operators import cohort as H

SNAPSHOT = C.DEFAULT.snapshot_date


@pytest.fixture(scope="module")
def flags(spark):
    codes = spark.createDataFrame(
        [("k", "ckd"), ("k", "qualifying"), ("h", "hypertension"), ("h", "qualifying"), ("d", "diabetes"), ("d", "qualifying"),
         ("m", "acute_mi"), ("m", "cvd"), ("m", "qualifying"), ("c", "cvd")],
        "code string, code_group string",
    )
    day = dt.date(2020, 1, 1)
    conditions = [
        ("kidney", "k", day, 1), ("kidney+pressure", "k", day, 1), ("kidney+pressure", "h", day, 1), ("kidney+sugar", "k", day, 1),
        ("kidney+sugar", "d", day, 1), ("kidney+resolved", "k", day, 1), ("kidney+resolved", "h", day, 0),
        ("mi365", "m", SNAPSHOT - dt.timedelta(365), 1), ("mi366", "m", SNAPSHOT - dt.timedelta(366), 1), ("vessel", "c", day, 1),
    ]
    df = spark.createDataFrame(
        [(p, c, d, a, "clinical_active") for p, c, d, a in conditions],
        "patient_id string, snomed_code string, onset_date date, is_active int, complication_category string",
    )
    return H.patient_condition_flags(df, codes)


def test_kidney_disease_needs_diabetes_or_hypertension(flags):
    eligible = {r["patient_id"] for r in H.eligible_patients(flags).collect()}
    assert eligible == {"kidney+pressure", "kidney+sugar", "mi365", "mi366"}
    assert {r["patient_id"] for r in H.qualifying_patients(flags).collect()} == eligible | {"kidney", "kidney+resolved"}


def test_a_heart_attack_is_recent_for_365_days(flags):
    status = {r["patient_id"]: r["cvd_status"] for r in H.cvd_status(flags).collect()}
    assert (status["mi365"], status["mi366"], status["kidney+sugar"]) == ("RECENT", "ESTABLISHED", "NONE")


def test_lift_is_null_without_a_rate_to_compare_with(spark):
    schema = "patient_id string, is_worsening_unstable int"
    events = spark.createDataFrame([("a",), ("c",)], "patient_id string")
    both = spark.createDataFrame([("a", 1), ("b", 1), ("c", 0), ("d", 0), ("e", 0), ("f", 0)], schema)
    assert tuple(V.holdout_lift(both, events).first()) == (50.0, 25.0, 2.0)
    assert V.holdout_lift(both.filter("is_worsening_unstable = 1"), events).first()["lift"] is None
    assert V.holdout_lift(both.filter("patient_id <> 'c'"), events).first()["lift"] is None


def test_only_the_day_before_birth_is_repaired(spark):
    birth = dt.date(2000, 3, 1)
    patients = spark.createDataFrame([("p", birth), ("q", None)], "patient_id string, birthdate date")
    days = [birth - dt.timedelta(2), birth - dt.timedelta(1), birth]
    readings = spark.createDataFrame([("p", d) for d in days] + [("q", birth), ("r", birth), ("p", None)], "patient_id string, observation_date date")
    found = sorted((r["patient_id"], str(r["observation_date"])) for r in CL.repair_prebirth_dates(readings, patients).collect())
    assert found == [("p", "2000-02-28"), ("p", "2000-03-01"), ("p", "2000-03-01"), ("p", "None"), ("q", "2000-03-01"), ("r", "2000-03-01")]
    late = readings.filter(readings["observation_date"] > birth - dt.timedelta(2))
    first = {r["patient_id"]: r["observation_window_start"] for r in CL.first_reading_dates(late, patients).collect()}
    assert first == {"p": birth, "q": birth, "r": birth}


def test_every_encounter_class(spark):
    expected = {
        "ambulatory": "AMB", "wellness": "AMB", "outpatient": "AMB", "urgentcare": "EMER", "emergency": "EMER", "Emergency": "EMER",
        "inpatient": "IMP", "snf": "IMP", "virtual": "VR", "home": "HH", "hospice": "HH", "other": "AMB", None: "AMB",
    }
    df = spark.createDataFrame([(k, None) for k in expected], "encounter_class string, encounter_end date")
    rows = CL.encounter_status_class(df).collect()
    assert {r["encounter_class"]: r["fhir_class"] for r in rows} == expected
    assert {r["fhir_status"] for r in rows} == {"in-progress"}


def test_a_marker_without_threshold_has_no_exceedance(spark):
    day = dt.date(2025, 6, 15)
    p = scored(spark, rules_folder(), [("p", C.SBP, 150.0, day)], [("p", "NONE")])
    p.__dict__["thresholds"] = spark.read.parquet(os.path.join(rules_folder(), "marker_thresholds.parquet")).filter("loinc_code <> '8480-6'")
    assert one(p.marker_scores, patient_id="p")["mean_i"] is None
