"""Monitoring reports on small tables made up for the tests; expected values are worked out by hand."""

from __future__ import annotations

import datetime as dt
import os
import tempfile

from compare import rows_of_spark
from pyspark.sql import functions as F

from pulsebands.operators import monitoring as M
from pulsebands.plans import monitoring as PM


def _rows(df, *columns):
    return sorted((tuple(r) for r in df.select(*columns).collect()), key=str)


def test_band_transitions(spark):
    schema = "patient_id string, final_band int, band_driver_marker string"
    before = spark.createDataFrame([("a", 1, "BMI"), ("b", 3, "BMI"), ("c", 2, None), ("d", 2, "eGFR"), ("e", None, "BMI")], schema)
    now = spark.createDataFrame([("a", 2, "BMI"), ("b", 1, "HbA1c"), ("c", 2, "BMI"), ("e", 4, "BMI"), ("f", None, None)], schema)
    columns = ("patient_id", "change", "driver_changed")
    assert _rows(M.band_transitions(before, now), *columns) == [
        ("a", "up", 0), ("b", "down", 1), ("c", "same", 0), ("d", "gone", 0), ("e", "new", 0)
    ]
    assert {r[1:] for r in _rows(M.band_transitions(now, now), *columns)} == {("same", 0)}


def test_late_arrivals_in_any_time_zone(spark):
    lines = [
        ("2025-01-31T23:30:00Z", "2025-01-31 23:59:59"),
        ("2025-01-31", "2025-02-01 00:00:00"),
        (" 2025-01-12 ", "2025-01-31 00:00:00"),
        ("2025-01-11", "2025-01-31 00:00:00"),
        ("", "2025-01-31 00:00:00"),
        ("soon", "2025-01-31 00:00:00"),
    ]
    zone = spark.conf.get("spark.sql.session.timeZone")
    found = []
    for other in ("UTC", "Asia/Tokyo"):
        spark.conf.set("spark.sql.session.timeZone", other)
        df = spark.createDataFrame(lines, "START string, at string")
        df = df.withColumn("extracted_at", F.to_timestamp(F.concat("at", F.lit("+00:00"))))
        found.append(_rows(M.late_arrival_profile({"encounters": (df, "START")}), "tbl", "month", "delay_band", "n", "share"))
    spark.conf.set("spark.sql.session.timeZone", zone)
    assert found[0] == found[1] == [
        ("encounters", "2025-01", "days", 2, 0.5),
        ("encounters", "2025-01", "late", 1, 0.25),
        ("encounters", "2025-01", "same day", 1, 0.25),
        ("encounters", None, "undated", 2, 1.0),
    ]


def test_mapping_coverage_and_the_work_list(spark):
    conditions = "patient_id string, snomed_code string, snomed_description string, complication_category string, is_active int"
    clinical = "clinical_active"
    first = spark.createDataFrame(
        [("p", "1", "one", clinical, 1), ("q", "1", "one", clinical, 1), ("p", "2", "two", clinical, 1), ("p", "9", "x", clinical, 0)],
        conditions,
    )
    second = spark.createDataFrame([("p", "2", "Two", clinical, 1), ("q", "1 ", "one", clinical, 1), ("q", "3", "y", "excluded_admin", 1)], conditions)
    code_map = spark.createDataFrame(
        [("1", "I1", "d", None, "heart", "extension"), ("1", "I0", "d", None, "vessel", "base")],
        "snomed_code string, icd10_code string, icd10_desc string, snomed_desc_corrected string, category string, source string",
    )
    extracts = {"conditions": first, "problem_list": second}
    assert _rows(M.terminology_coverage(extracts, code_map), "extract_name", "category", "source", "n", "code_count") == [
        ("conditions", "vessel", "base", 2, 1), ("conditions", None, None, 1, 1), ("problem_list", None, None, 2, 2)
    ]
    assert _rows(M.unmapped_condition_codes(extracts, code_map), "snomed_code", "patient_count", "maps_when_trimmed") == [
        ("1 ", 1, 1), ("2", 1, 0)
    ]


def test_units_and_exact_medians(spark):
    rows = [("a", "mg", 1.0, "p"), ("a", "mg", 2.0, "p"), ("a", "mg", 9.0, "q"), ("a", "mg", 4.0, "q"), ("a", "g", 5.0, "p"),
            ("a", None, 7.0, "p"), ("a", "mg", None, "p"), ("b", None, 1.0, "p")]
    df = spark.createDataFrame(rows, "loinc_code string, units string, value_numeric double, patient_id string")
    assert _rows(M.marker_unit_profile(df), "*") == [
        ("a", "g", 1, 1, 5.0, 5.0, 5.0, 2), ("a", "mg", 4, 2, 1.0, 3.0, 9.0, 2), ("a", None, 1, 1, 7.0, 7.0, 7.0, 2), ("b", None, 1, 1, 1.0, 1.0, 1.0, 0)
    ]


def test_recall_list(spark):
    day = dt.date(2025, 4, 5)
    cohort = spark.createDataFrame([("p",), ("dead",)], "patient_id string")
    patients = spark.createDataFrame([("p", None), ("dead", day)], "patient_id string, deathdate date")
    readings = [("p", "4548-4", day, 7.0, 0), ("p", "4548-4", dt.date(2020, 1, 1), 7.0, 0), ("p", "18262-6", day, 7.0, 1)]
    observations = spark.createDataFrame(readings, "patient_id string, loinc_code string, observation_date date, value_numeric double, value_excluded int")
    window = spark.createDataFrame([("p", "8480-6"), ("p", "8480-6")], "patient_id string, loinc_code string")
    found = M.reading_recall_list(cohort, patients, observations, window)
    assert _rows(found, "loinc_code", "last_reading_date", "days_since") == [
        ("18262-6", None, None), ("33914-3", None, None), ("39156-5", None, None), ("4548-4", day, 366)
    ]


def test_a_snapshot_run_again_replaces_its_rows_only(spark, small_folder):
    out = os.path.join(tempfile.mkdtemp(prefix="history-"), "bands")
    days = [dt.date(2025, 12, 6), dt.date(2026, 4, 6)]
    first = rows_of_spark(PM.band_history(spark, small_folder, out, days), ["snapshot_date", *PM.HISTORY_COLUMNS])
    again = rows_of_spark(PM.band_history(spark, small_folder, out, days[:1]), ["snapshot_date", *PM.HISTORY_COLUMNS])
    assert first == again and len(first) > 0


def test_unchanged_thresholds_move_nobody(spark, small_folder):
    from pulsebands.plans.queries import pipeline

    p = pipeline(spark, small_folder)
    same = PM.guideline_change(p, p.thresholds.filter(F.col("loinc_code") == "8480-6"), tempfile.mkdtemp(prefix="guideline-") + "/run")
    rows = same.collect()
    assert sum(r["n"] for r in rows) == p.patient_bands.count()
    assert all(r["band_before"] == r["band_after"] and r["newly_breached"] == 0 for r in rows)


def test_bands_by_the_events_of_the_next_year(spark):
    start, later = dt.date(2024, 2, 29), dt.date(2025, 1, 1)
    encounters = [
        ("a", "inpatient", start),  # on the day itself
        ("a", "emergency", dt.date(2025, 2, 28)),  # the last day
        ("b", "emergency", dt.date(2025, 3, 1)),
        ("c", "Inpatient", dt.date(2024, 6, 1)),
        ("d", "inpatient", dt.date(2024, 6, 2)),
        ("d", "inpatient", dt.date(2024, 6, 1)),
        ("d", "inpatient", None),
    ]
    encounters = spark.createDataFrame(encounters, "patient_id string, encounter_class string, encounter_date date")
    events = M.acute_after(encounters, spark.createDataFrame([(start,), (later,)], "snapshot_date date"))
    assert _rows(events, "patient_id", "snapshot_date", "event_date") == [
        ("a", start, dt.date(2025, 2, 28)), ("a", later, dt.date(2025, 2, 28)), ("b", later, dt.date(2025, 3, 1)), ("d", start, dt.date(2024, 6, 1))
    ]
    banded = spark.createDataFrame([(start, p, b) for p, b in (("a", 3), ("b", 3), ("c", None), ("d", 4))] + [(dt.date(2023, 1, 1), "a", 1)],
                                   "snapshot_date date, patient_id string, final_band int")
    rates = M.band_outcome_rates(banded.join(events, ["patient_id", "snapshot_date"], "left"))
    assert _rows(rates.filter(F.col("cutoff_date") == F.lit(start)), "final_band", "n", "events", "event_rate_pct", "lift") == [
        (3, 2, 1, 50.0, 1.0), (4, 1, 1, 100.0, 2.0), (None, 1, 0, 0.0, 0.0)
    ]
    assert _rows(rates.filter(F.col("cutoff_date") < F.lit(start)), "final_band", "n", "events", "lift") == [(1, 1, 0, None)]


def test_survival_with_ties_deaths_and_censoring(spark):
    start = dt.date(2025, 4, 6)

    def day(k):
        return start + dt.timedelta(days=k)

    # Patient: band, death, first event.
    people = {
        "a": (1, None, day(10)), "b": (1, day(50), day(10)), "c": (1, day(10), None), "d": (1, day(20), day(30)), "e": (1, None, day(365)),
        "f": (1, day(0), None), "g": (2, None, None), "h": (None, day(3), day(3)),
    }
    banded = spark.createDataFrame([(p, v[0]) for p, v in people.items()], "patient_id string, final_band int")
    patients = spark.createDataFrame([(p, v[1]) for p, v in people.items()], "patient_id string, deathdate date")
    events = spark.createDataFrame([(p, v[2]) for p, v in people.items() if v[2]], "patient_id string, event_date date")
    curve = M.survival_curve(M.follow_up(banded, patients, events, start))
    found = _rows(curve, "final_band", "day", "at_risk", "events", "survival")
    assert [r[:4] for r in found] == [(1, 10, 5, 2), (1, 365, 1, 1), (None, 3, 1, 1)]
    assert [round(r[4], 12) for r in found] == [0.6, 0.0, 0.0]


def test_later_lines_leave_a_snapshot_as_it_was(spark, small_folder, tmp_path):
    """Readings that arrive after the day, made up for the test, change nothing."""
    day = dt.date(2025, 12, 6)
    for name in ("patients", "encounters", "conditions", "code_map", "marker_thresholds", "cohort_codes", "observations"):
        lines = spark.read.parquet(f"{small_folder}/{name}.parquet")
        if name == "observations":
            late = lines.withColumns({"VALUE": F.lit("999"), "ENCOUNTER": F.lit(""), "line_no": F.col("line_no") + 10_000_000})
            lines = lines.unionByName(late.withColumn("extracted_at", F.lit("2025-12-07 00:00:00").cast(lines.schema["extracted_at"].dataType)))
        lines.write.parquet(f"{tmp_path}/{name}.parquet")
    columns = ["snapshot_date", *PM.HISTORY_COLUMNS]
    before = rows_of_spark(PM.band_history(spark, small_folder, f"{tmp_path}/before", [day]), columns)
    assert before and before == rows_of_spark(PM.band_history(spark, str(tmp_path), f"{tmp_path}/after", [day]), columns)
