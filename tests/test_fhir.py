"""FHIR export: part sizes, per-patient limits, and bundles parsed back from the written files.

Patients, readings, medications and encounters here are made up for the tests.
"""

from __future__ import annotations

import datetime as dt
import glob
import json
import os
import tempfile

import pytest
from pyspark.sql import functions as F

from helpers import rules_folder
from pulsebands import config as C
from pulsebands.plans import jobs as J
from pulsebands.plans import queries

D0 = dt.date(2025, 1, 1)


def roster_of(spark, n):
    return spark.range(n).select(F.format_string("P%04d", "id").alias("patient_id"))


def _bundle_lines(out: str, part: int) -> list[str]:
    lines = []
    for path in glob.glob(os.path.join(out, "bundles", f"part={part}", "*.txt")):
        with open(path, encoding="utf-8") as file:
            lines += file.read().splitlines()
    return lines


def _limit_tables(spark):
    roster = spark.createDataFrame([("P", "NONE")], "patient_id string, cvd_status string")
    obs = []
    oid = 0
    for i in range(51):
        day = D0 + dt.timedelta(days=i)
        for code, value in ((C.SBP, 150.04), (C.DBP, 80.0)):
            oid += 1
            obs.append((oid, "P", f"E{i}", day, code, value, 0, "final", "vital-signs", "mmHg", "Blood  pressure"))
        oid += 1
        obs.append((oid, "P", f"E{i}", day, C.HBA1C, 7.123456, 0, "final", None, None, "HbA1c"))
    observations = spark.createDataFrame(
        obs,
        "observation_id long, patient_id string, encounter_id string, observation_date date, loinc_code string, "
        "value_numeric double, value_excluded int, observation_status string, category string, units string, "
        "description string",
    )
    meds = [("P", None, "106892", "insulin  x", D0 + dt.timedelta(days=i), None, 1, None, None, 1, 2.0) for i in range(11)]
    medications = spark.createDataFrame(
        meds,
        "patient_id string, encounter_id string, medication_code string, medication_description string, "
        "start_date date, stop_date date, is_active int, reason_code string, reason_description string, "
        "dispenses int, total_cost double",
    )
    encs = [(f"E{i}", "P", D0 + dt.timedelta(days=i), None, "in-progress", "AMB", "59621000", "High  blood pressure")
            for i in range(6)]
    encounters = spark.createDataFrame(
        encs,
        "encounter_id string, patient_id string, encounter_date date, encounter_end date, fhir_status string, "
        "fhir_class string, reason_code string, reason_description string",
    )
    thresholds = spark.read.parquet(os.path.join(rules_folder(), "marker_thresholds.parquet"))
    return roster, observations, medications, encounters, thresholds


def test_rerun_writes_same_bundles(spark):
    runs = []
    for _ in range(2):
        out = tempfile.mkdtemp(prefix="fhir-rerun-")
        J.fhir_export_job(spark, rules_folder(), out)
        runs.append([sorted(_bundle_lines(out, part)) for part in (1, 2, 3)])
    assert runs[0] == runs[1]
