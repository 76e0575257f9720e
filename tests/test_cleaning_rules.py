"""Ingest and cleaning rules on hand-built raw extract lines (all made up for the tests)."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import functions as F

from pulsebands.operators import clean as CL
from pulsebands.operators import ingest as I
from pulsebands.plans.pipeline import RiskPipeline
from pulsebands.sources.extracts import extract_schema

ARRIVED = dt.datetime(2025, 6, 1, 12, 0, 0)


def raw_observations(spark, lines):
    """lines: (line_no, patient, encounter, date, code, value)."""
    rows = [(p, e, d, "laboratory", c, "desc", v, "mg/dL", "numeric", ARRIVED, n) for n, p, e, d, c, v in lines]
    return spark.createDataFrame(rows, extract_schema("observations"))


def test_repeated_reading_with_and_without_encounter(spark):
    raw = raw_observations(spark, [
        (1, "P", "E1", "2025-06-01", "8480-6", "150"),
        (2, "P", "E1", "2025-06-01", "8480-6", "150"),
        (3, "P", "", "2025-06-01", "72166-2", "never"),
        (4, "P", "", "2025-06-01", "72166-2", "never"),
    ])
    out = I.ingest_observations(raw)
    assert sorted(r["observation_id"] for r in out.collect()) == [1, 3, 4]


def test_first_line_wins_even_if_listed_later(spark):
    raw = raw_observations(spark, [
        (9, "P", "E1", "2025-06-01", "8480-6", "151"),
        (5, "P", "E1", "2025-06-01", "8480-6", "150"),
    ])
    assert [r["observation_id"] for r in I.ingest_observations(raw).collect()] == [5]


def test_value_typing(spark):
    raw = raw_observations(spark, [
        (1, "P", "E1", "2025-06-01", "8480-6", " 140 "),
        (2, "P", "E2", "2025-06-01", "8480-6", "nan"),
        (3, "P", "E3", "2025-06-01", "8480-6", "1d"),
        (4, "P", "E4", "2025-06-01", "8480-6", "<5"),
        (5, "P", "E5", "2025-06-01T00:00:00Z", "8480-6", ""),
    ])
    rows = {r["observation_id"]: r for r in I.ingest_observations(raw).collect()}
    assert rows[1]["value_numeric"] == 140.0 and rows[1]["observation_type"] == "numeric"
    for i in (2, 3, 4, 5):
        assert rows[i]["value_numeric"] is None and rows[i]["observation_type"] == "text"
    assert rows[5]["observation_date"] == dt.date(2025, 6, 1)


def test_plausibility(spark):
    rows = [(i, "P", v) for i, v in enumerate((-1.0, 0.0, 19.9, 20.0), start=1)]
    df = spark.createDataFrame(rows, "observation_id long, patient_id string, value_numeric double").withColumn(
        "loinc_code", F.lit("18262-6")
    )
    out = {r["observation_id"]: r["value_excluded"] for r in CL.plausibility_rules(df).collect()}
    assert out == {2: 1, 3: 1, 4: 0}


def test_condition_codes(spark):
    df = spark.createDataFrame(
        [("C61", "Cancer", None), ("K08.409", "Tooth loss", None), ("44054006", "Diabetes (finding)", "E11"),
         ("10509002", "Admin row (person)", None)],
        "snomed_code string, snomed_description string, icd10_code string",
    )
    out = {r["snomed_code"]: (r["complication_category"], r["icd10_code"]) for r in CL.condition_category(df).collect()}
    assert out == {
        "C61": ("excluded_field_error", None),
        "K08.409": ("excluded_field_error", "K08.409"),
        "44054006": ("clinical_active", "E11"),
        "10509002": ("excluded_admin", None),
    }


def test_patient_dedup_by_id_then_pseudonym(spark):
    rows = [
        ("A", "1980-01-01", "", "900-00-0001", "F", "r", "e", "20,000", "c", "s", 1),
        ("A", "1980-01-01", "", "900-00-0009", "F", "r", "e", "30000", "c", "s", 2),
        ("B", "1990-05-05T00:00:00Z", "", "900-00-0001", " F", "r", "e", "n/a", "c", "s", 3),
        ("C", "", "", "900-00-0003", "f", "r", "e", "", "c", "s", 4),
    ]
    out = {r["patient_id"]: r for r in I.ingest_patients(spark.createDataFrame(rows, extract_schema("patients"))).collect()}
    assert sorted(out) == ["A", "C"]
    assert out["A"]["income"] is None and out["A"]["sex"] == "F"
    assert out["C"]["sex"] == "M" and out["C"]["birthdate"] is None
    assert len(out["A"]["nhs_number_hash"]) == 16


def test_deprivation_bands(spark):
    df = spark.createDataFrame([(i,) for i in (None, 0.0, 14999.0, 15000.0, 99999.0, 100000.0)], "income double")
    out = [r["d"] for r in df.select(CL.deprivation_decile().alias("d")).collect()]
    assert out == [None, 1, 1, 2, 9, 10]


def test_code_map_base_row_wins(spark):
    rows = [
        ("111", "E11", "Diabetes", None, "c", "extension"),
        ("111", "E11.9", "Diabetes without complication", "Type 2 diabetes", "c", "base"),
        ("222", "I10", "Hypertension", None, "c", "extension"),
    ]
    cols = "snomed_code string, icd10_code string, icd10_desc string, snomed_desc_corrected string, category string, source string"
    merged = {r["snomed_code"]: (r["icd10_code"], r["source"]) for r in I.terminology_merge(spark.createDataFrame(rows, cols)).collect()}
    assert merged == {"111": ("E11.9", "base"), "222": ("I10", "extension")}


def test_inverted_medication_intervals(spark):
    rows = [(dt.date(2025, 1, 2), dt.date(2025, 1, 1)), (dt.date(2025, 1, 1), None), (None, dt.date(2025, 1, 1)),
            (dt.date(2025, 1, 1), dt.date(2025, 1, 1))]
    meds = spark.createDataFrame(rows, "start_date date, stop_date date")
    assert CL.drop_inverted_intervals(meds).count() == 3


def test_quality_report_of_extracts_and_of_written_tables(spark, odd_folder, tmp_path):
    """Orphans left out after counting give the same report as orphans removed before the tables were written."""
    from pulsebands.plans import jobs, queries

    jobs.ehr_ingest_clean(spark, odd_folder, str(tmp_path))
    written = {r.check_name: r.result for r in spark.read.parquet(f"{tmp_path}/quality_report").collect()}
    assert {r.check_name: r.result for r in queries.quality_report(spark, odd_folder).collect()} == written
    assert len(written) == 26 and written["observations_orphans"] == 0


def test_readings_dealt_out_by_patient_are_repaired_like_any_others(spark, small_folder):
    p = RiskPipeline.from_folder(spark, small_folder)
    expected = CL.repaired_observations(p.ingested_observations, p.ingested_patients)
    columns = expected.columns
    found = p.repaired_observations.select(*columns)
    assert found.count() == expected.count() > 0
    assert found.exceptAll(expected).isEmpty()
