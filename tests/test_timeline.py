"""Episodes of care and readings before events, on encounters and readings made up for the tests."""

from __future__ import annotations

import datetime as dt

from pulsebands.operators.timeline import care_episodes, last_reading_before_event, readings_under_medication

ENCOUNTERS = "encounter_id string, patient_id string, encounter_date date, encounter_end date, encounter_class string"
READINGS = "observation_id bigint, patient_id string, loinc_code string, observation_date date, value_numeric double, value_excluded int"


def day(k: int) -> dt.date:
    return dt.date(2025, 1, 1) + dt.timedelta(days=k - 1)


def test_episodes(spark):
    rows = [
        ("a", "p", day(1), day(10), "ambulatory"),
        ("b", "p", day(2), day(3), "inpatient"),  # inside the first
        ("c", "p", day(10), day(12), "Emergency"),  # shares its last day; the class is no exact match
        ("d", "p", day(13), None, "wellness"),  # starts the day after: a new episode, still open
        ("e", "p", day(13), day(5), "wellness"),  # ends before it starts: one day
        ("f", "p", day(20), day(20), None),
        ("g", "q", day(4), day(4), "emergency"),
        ("h", "q", None, day(9), "emergency"),
    ]
    found = care_episodes(spark.createDataFrame(rows, ENCOUNTERS)).orderBy("patient_id", "episode_start").collect()
    assert [tuple(r) for r in found] == [
        ("p", day(1), day(12), 3, 1, None),
        ("p", day(13), day(13), 2, 0, 1),
        ("p", day(20), day(20), 1, 0, 7),
        ("q", day(4), day(4), 1, 1, None),
    ]


def test_last_reading_before_event(spark):
    encounters = [
        ("x", "p", day(10), None, "inpatient"),
        ("y", "p", day(10), None, "emergency"),
        ("z", "p", day(30), None, "emergency"),
        ("no", "p", day(30), None, "ambulatory"),
        ("w", "q", day(1), None, "emergency"),
    ]
    readings = [
        (1, "p", "8480-6", day(3), 120.0, 0),
        (3, "p", "8480-6", day(9), 130.0, 0),
        (2, "p", "8480-6", day(9), 140.0, 0),
        (4, "p", "8480-6", day(10), 150.0, 0),  # the events' own day
        (5, "p", "8480-6", day(20), 20.0, 1),
        (6, "p", "8480-6", day(21), None, 0),
        (7, "q", "8480-6", day(1), 110.0, 0),
        (8, "p", "2093-3", day(2), 5.0, 0),
    ]
    found = last_reading_before_event(spark.createDataFrame(encounters, ENCOUNTERS), spark.createDataFrame(readings, READINGS))
    rows = found.collect()
    assert len(rows) == 4 * 5
    systolic = {r.encounter_id: (r.observation_id, r.value_numeric, r.days_before) for r in rows if r.loinc_code == "8480-6"}
    assert systolic == {"x": (3, 130.0, 1), "y": (3, 130.0, 1), "z": (4, 150.0, 20), "w": (None, None, None)}
    assert all(r.observation_id is None for r in rows if r.loinc_code != "8480-6")


def test_readings_on_and_off_a_drug(spark):
    medications = [
        ("p", "d", day(5), day(10)),
        ("p", "d", day(5), day(7)),  # overlaps
        ("p", "d", day(5), day(10)),  # a copy
        ("p", "d", day(20), None),
        ("p", "e", day(1), day(1)),
        ("p", None, day(1), None),
        ("p", "f", None, None),
        ("stranger", "d", day(1), None),
    ]
    readings = [
        (1, "p", "8480-6", day(4), 100.0, 0),
        (2, "p", "8480-6", day(5), 110.0, 0),
        (3, "p", "8480-6", day(10), 120.0, 0),
        (4, "p", "8480-6", day(10), 130.0, 0),
        (5, "p", "8480-6", day(11), 140.0, 0),
        (6, "p", "8480-6", day(400), 150.0, 0),
        (7, "p", "8480-6", day(6), 10.0, 1),
        (8, "p", "4548-4", day(6), 7.0, 0),
        (9, "q", "8480-6", day(6), 99.0, 0),
        (10, "stranger", "8480-6", day(6), 99.0, 0),
    ]
    found = readings_under_medication(
        spark.createDataFrame(medications, "patient_id string, medication_code string, start_date date, stop_date date"),
        spark.createDataFrame(readings, READINGS),
        spark.createDataFrame([("p",), ("q",)], "patient_id string"),
    )
    assert sorted(tuple(r) for r in found.collect()) == [
        ("d", "4548-4", 1, 1, 7.0, 0, None),
        ("d", "8480-6", 1, 4, 127.5, 2, 120.0),
        ("e", "4548-4", 1, 0, None, 1, 7.0),
        ("e", "8480-6", 1, 0, None, 6, 125.0),
    ]
