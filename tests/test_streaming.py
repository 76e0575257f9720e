"""Readings arriving over time: replays, restarts and late lines.

Landing folders are cut from the small test extract by arrival time.
"""

from __future__ import annotations

import datetime as dt
import os
import tempfile

from pyspark.sql import functions as F

from compare import rows_of_spark
from pulsebands.operators import ingest as I
from pulsebands.plans.pipeline import RiskPipeline
from pulsebands.sources.extracts import read_extract
from pulsebands.streaming import readings as RD

COLUMNS = list(RD.READING_COLUMNS)


def _lines(spark, small_folder):
    return read_extract(spark, os.path.join(small_folder, "observations.parquet"), "observations")


def _full(lines):
    return rows_of_spark(I.ingest_observations(lines).select(*COLUMNS), COLUMNS)


def test_incremental_merge_resumes_and_ignores_replays(spark, small_folder):
    lines = _lines(spark, small_folder)
    cuts = [dt.datetime(2020, 1, 1), dt.datetime(2025, 6, 1)]
    path = tempfile.mkdtemp(prefix="merge-")
    batches = RD.arrival_batches(lines, cuts)
    RD.add_reading_lines(spark, path, batches[0])
    # A stop after the first batch: the rerun resumes and replays nothing twice.
    out = RD.incremental_observation_merge(spark, lines, path, cuts)
    RD.add_reading_lines(spark, path, batches[1])
    assert RD.stored_lines(spark, path).count() == lines.count()
    assert rows_of_spark(out, COLUMNS) == _full(lines)


def test_later_deliveries_and_other_cut_points_equal_a_full_reload(spark, small_folder):
    lines = _lines(spark, small_folder)
    path = tempfile.mkdtemp(prefix="merge-deliveries-")
    cut = dt.datetime(2023, 1, 1)
    # The first delivery ends before the cut point, so its open-ended batch is empty.
    RD.incremental_observation_merge(spark, lines.filter(F.col("extracted_at") < dt.datetime(2021, 1, 1)), path, [cut])
    second = RD.incremental_observation_merge(spark, lines.filter(F.col("line_no") % 3 != 0), path, [cut])
    assert rows_of_spark(second, COLUMNS) != _full(lines)
    third = RD.incremental_observation_merge(spark, lines, path, [cut, dt.datetime(2025, 1, 1)])
    assert rows_of_spark(third, COLUMNS) == _full(lines)


def test_a_batch_writes_only_to_the_months_it_touches(spark, small_folder):
    lines = _lines(spark, small_folder)
    path = tempfile.mkdtemp(prefix="merge-months-")
    RD.add_reading_lines(spark, path, lines)
    before = set(RD.stored_lines(spark, path).inputFiles())
    # Made-up lines: one reading sent again under a new date and line number.
    one = lines.limit(1).withColumn("DATE", F.lit("2024-02-29T00:00:00Z")).withColumn("line_no", F.lit(10**9))
    assert RD.add_reading_lines(spark, path, one) == ["2024-02"]
    after = set(RD.stored_lines(spark, path).inputFiles())
    assert before < after and all("_month=2024-02" in file for file in after - before)


def test_a_month_that_loses_its_only_value_loses_its_rows(spark, small_folder):
    from pulsebands.plans.pipeline import RiskPipeline

    p = RiskPipeline.from_folder(spark, small_folder)
    args = (p.ingested_patients, p.encounters, p.cohort, p.thresholds)
    patient = p.cohort.select("patient_id").first()[0]
    path = tempfile.mkdtemp(prefix="merge-vanishing-")
    # Made-up lines of one reading; the second arrives later, comes first in the file and has no number.
    line = _lines(spark, small_folder).filter("CODE = '4548-4' AND ENCOUNTER != ''").limit(1).withColumn("PATIENT", F.lit(patient))
    line = line.withColumn("DATE", F.lit("2025-09-03")).withColumn("VALUE", F.lit("8.1")).withColumn("line_no", F.lit(9))
    for later, rows in ((line, 1), (line.withColumn("VALUE", F.lit("<5")).withColumn("line_no", F.lit(8)), 0)):
        months = RD.add_reading_lines(spark, path, later)
        RD.rebuild_months(spark, path, months, lambda kept: RD.monthly_rows(kept, *args))
        assert RD.monthly_table(spark, path).count() == rows


def test_lower_line_arriving_later_wins(spark, small_folder):
    lines = _lines(spark, small_folder).filter(F.col("CODE") == "8480-6").limit(50)
    # Made-up copies: each line re-sent with a higher line number, arriving first.
    early = lines.withColumn("line_no", F.col("line_no") + 10_000_000)
    path = tempfile.mkdtemp(prefix="merge-late-")
    RD.add_reading_lines(spark, path, early)
    RD.add_reading_lines(spark, path, lines)
    kept = {r["observation_id"] for r in RD.kept_readings(spark, path).collect()}
    assert kept == {r["line_no"] for r in lines.collect()}


def test_stream_restarts_without_loss_or_duplication(spark, small_folder):
    lines = _lines(spark, small_folder)
    base = tempfile.mkdtemp(prefix="stream-")
    landing = os.path.join(base, "landing")
    years = [dt.datetime(y, 1, 1) for y in (2018, 2022, 2025)]
    at = F.col("extracted_at")
    bins = [at < years[0], (at >= years[0]) & (at < years[1]), (at >= years[1]) & (at < years[2]), at.isNull() | (at >= years[2])]
    table, checkpoint = os.path.join(base, "table"), os.path.join(base, "checkpoint")
    for i, cond in enumerate(bins[:2]):
        lines.filter(cond).coalesce(1).write.parquet(os.path.join(landing, f"arrival-{i}"))
    RD.ingest_reading_stream(spark, os.path.join(landing, "*"), table, checkpoint)
    # The stream stops; more deliveries land; the restarted stream picks up only those.
    for i, cond in enumerate(bins[2:], start=2):
        lines.filter(cond).coalesce(1).write.parquet(os.path.join(landing, f"arrival-{i}"))
    out = RD.ingest_reading_stream(spark, os.path.join(landing, "*"), table, checkpoint)
    assert rows_of_spark(out, COLUMNS) == _full(lines)


def test_a_new_checkpoint_loses_nothing(spark, small_folder):
    lines = _lines(spark, small_folder)
    base = tempfile.mkdtemp(prefix="stream-checkpoint-")
    landing, table = os.path.join(base, "landing"), os.path.join(base, "table")
    cut = dt.datetime(2024, 1, 1)
    at = F.col("extracted_at")
    for k, part in enumerate((lines.filter(at < cut), lines.filter(at.isNull() | (at >= cut)))):
        part.write.parquet(os.path.join(landing, f"arrival-{k}"))
        out = RD.ingest_reading_stream(spark, os.path.join(landing, "*"), table, os.path.join(base, f"checkpoint-{k}"), 50)
    assert rows_of_spark(out, COLUMNS) == _full(lines)


def test_monthly_stream_equals_batch_months(spark, small_folder):
    from pulsebands.plans.pipeline import RiskPipeline

    lines = _lines(spark, small_folder)
    base = tempfile.mkdtemp(prefix="stream-monthly-")
    landing = os.path.join(base, "landing")
    at = F.col("extracted_at")
    cut = dt.datetime(2025, 6, 1)
    p = RiskPipeline.from_folder(spark, small_folder)
    args = (p.ingested_patients, p.encounters, p.cohort, p.thresholds)
    state, checkpoint = os.path.join(base, "state"), os.path.join(base, "checkpoint")
    # Lines arriving after the cut land only after the first run; many of them belong to months already reported.
    lines.filter(at < cut).coalesce(1).write.parquet(os.path.join(landing, "arrival-0"))
    RD.monthly_exceedance_stream(spark, os.path.join(landing, "*"), state, checkpoint, *args)
    lines.filter(at.isNull() | (at >= cut)).coalesce(1).write.parquet(os.path.join(landing, "arrival-1"))
    out = RD.monthly_exceedance_stream(spark, os.path.join(landing, "*"), state, checkpoint, *args)
    cols = list(RD.MONTHLY_COLUMNS)
    assert rows_of_spark(out, cols) == rows_of_spark(p.monthly_exceedance.select(*cols), cols)


def test_monthly_rows_read_only_lines_that_can_be_scored(spark, small_folder):
    p = RiskPipeline.from_folder(spark, small_folder)
    path = tempfile.mkdtemp(prefix="scored-")
    RD.add_reading_lines(spark, path, _lines(spark, small_folder))
    rows = RD.monthly_rows(RD.kept_readings(spark, path), p.ingested_patients, p.encounters, p.cohort, p.thresholds)
    shown = spark.conf.get("spark.sql.maxMetadataStringLength")
    spark.conf.set("spark.sql.maxMetadataStringLength", "10000")
    try:
        plan = rows._jdf.queryExecution().executedPlan().toString()
    finally:
        spark.conf.set("spark.sql.maxMetadataStringLength", shown)
    scans = [s for s in plan.splitlines() if "FileScan" in s and path in s]
    assert scans and all("In(loinc_code" in s and "GreaterThanOrEqual(observation_date" in s for s in scans)


def test_lines_of_one_number_that_differ_in_what_is_missing_are_both_stored(spark, small_folder):
    path = tempfile.mkdtemp(prefix="missing-")
    line = _lines(spark, small_folder).limit(1).withColumns({"CATEGORY": F.lit("x"), "DESCRIPTION": F.lit(None).cast("string")})
    moved = line.withColumns({"CATEGORY": F.lit(None).cast("string"), "DESCRIPTION": F.lit("x")})
    for lines in (line, moved, line):
        RD.add_reading_lines(spark, path, lines)
    assert RD.stored_lines(spark, path).count() == 2
