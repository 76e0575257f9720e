"""Whole jobs: written outputs, reruns that rebuild rather than append, report files."""

from __future__ import annotations

import glob
import os
import tempfile

from compare import rows_of_spark
from pulsebands.plans import jobs as J


def _table_rows(spark, path):
    df = spark.read.parquet(path)
    return rows_of_spark(df, df.columns)


def test_load_and_clean_rerun_rebuilds(spark, small_folder):
    out = tempfile.mkdtemp(prefix="job-clean-")
    first = {r["tbl"]: r["n"] for r in J.ehr_ingest_clean(spark, small_folder, out).collect()}
    snapshot = {t: _table_rows(spark, os.path.join(out, t)) for t in J.CLEANED_TABLES}
    second = {r["tbl"]: r["n"] for r in J.ehr_ingest_clean(spark, small_folder, out).collect()}
    assert first == second
    for t in J.CLEANED_TABLES:
        assert _table_rows(spark, os.path.join(out, t)) == snapshot[t], t
    report = {r["check_name"]: r["result"] for r in spark.read.parquet(os.path.join(out, "quality_report")).collect()}
    assert len(report) == 26
    assert report["observations_negative_ldl"] == 0 and report["medications_stop_before_start"] == 0
    assert report["conditions_orphans"] == 0 and report["observations_orphans"] == 0


def test_readings_of_a_patient_stand_together_in_each_file(spark, small_folder):
    out = os.path.join(tempfile.mkdtemp(), "run")
    J.ehr_ingest_clean(spark, small_folder, out)
    for file in glob.glob(os.path.join(out, "observations", "*.parquet")):
        patients = [r[0] for r in spark.read.parquet(file).select("patient_id").collect()]
        changes = sum(a != b for a, b in zip(patients, patients[1:]))
        assert changes == max(0, len(set(patients)) - 1)


def test_scoring_run_writes_every_score_table(spark, small_folder):
    out = tempfile.mkdtemp(prefix="job-score-")
    bands = J.risk_scoring_run(spark, small_folder, out)
    for name in J.SCORE_TABLES + ("patient_cohort",):
        assert spark.read.parquet(os.path.join(out, name)).count() > 0, name
    rows = bands.collect()
    assert all(r["final_band"] in (1, 2, 3, 4) or r["status"] == "NO_DATA" for r in rows)
    assert all(r["final_band"] >= 2 for r in rows if r["cvd_status"] == "RECENT" and r["final_band"] is not None)
    tags = spark.read.parquet(os.path.join(out, "patient_bands")).select("scoring_bundle").distinct().collect()
    assert [t[0] for t in tags] == ["20260418_BANDS_V6"]


def test_reports_are_csv_with_headers(spark, small_folder):
    out = tempfile.mkdtemp(prefix="job-reports-")
    funnel = [r["n"] for r in J.reporting_export_job(spark, small_folder, out).orderBy("stage_order").collect()]
    assert funnel == sorted(funnel, reverse=True)
    for name in ("cohort_funnel", "band_migration", "driver_comparison", "band_distribution"):
        files = glob.glob(os.path.join(out, "reports", name, "part-*.csv"))
        assert len(files) == 1, name
        assert open(files[0]).readline().strip(), name
    assert glob.glob(os.path.join(out, "reports", "patient_summary", "part-*.csv"))


def test_backtest_writes_tables_and_reports(spark, small_folder):
    out = tempfile.mkdtemp(prefix="job-backtest-")
    lift = J.holdout_backtest(spark, small_folder, out).collect()
    assert len(lift) == 1
    for name in ("holdout_marker_scores", "holdout_signals"):
        assert os.path.isdir(os.path.join(out, name))
    for name in ("holdout_counts", "holdout_contingency", "holdout_lift", "validation_summary"):
        assert glob.glob(os.path.join(out, "reports", name, "part-*.csv")), name
