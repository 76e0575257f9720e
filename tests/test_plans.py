"""Physical plans: no Python UDF, no Cartesian product, filters and columns pushed to the scan."""

from __future__ import annotations

import re

import pytest
from pyspark.sql import functions as F

from pulsebands.operators import monitoring, reconcile
from pulsebands.plans import queries
from pulsebands.plans.queries import pipeline


def _plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def test_reading_scan_is_pruned_and_filtered(spark, small_folder):
    plan = _plan(pipeline(spark, small_folder).patient_bands)
    scans = [line for line in plan.splitlines() if "FileScan" in line and "observations.parquet" in line]
    assert scans, "the readings are scanned"
    for line in scans:
        read = re.search(r"ReadSchema: struct<([^>]*)>", line).group(1)
        assert "DESCRIPTION" not in read and "UNITS" not in read
        assert "In(CODE" in line


def test_readings_are_scanned_once(spark, small_folder):
    plan = _plan(pipeline(spark, small_folder).patient_bands)
    assert len(re.findall(r"FileScan parquet [^\n]*observations\.parquet", plan)) == 1


@pytest.mark.parametrize("stage", ["ingested_patients", "ingested_observations"])
def test_first_line_rules_limit_before_the_shuffle(spark, small_folder, stage):
    plan = _plan(getattr(pipeline(spark, small_folder), stage))
    assert re.search(r"WindowGroupLimit[^\n]*Partial", plan), "each task keeps its first row per key before shuffling"


def test_partition_sizing():
    from pulsebands.session import recommended_conf, shuffle_partitions_for

    assert shuffle_partitions_for(100 * 1024**4) == 409600
    assert shuffle_partitions_for(1) == 200
    conf = recommended_conf()
    assert conf["spark.sql.adaptive.enabled"] == "true" and conf["spark.sql.adaptive.skewJoin.enabled"] == "true"


def _grouped_after_patient_join(node, grouping=None):
    """Windows and aggregations by patient that get large tables' rows from a join by patient with no shuffle between."""
    name, text = node.nodeName(), node.simpleString(10_000)
    if "Exchange" in name:
        grouping = None
    elif name == "Window" or "Aggregate" in name and "partial_" not in text:
        grouping = text
    elif name == "SortMergeJoin" and grouping and re.match(r"SortMergeJoin(\(.*?\))? \[patient_id#\d+\], ", text):
        if re.search(r"FileScan parquet [^\n]*/(observations|encounters|medications)\.parquet", node.toString()):
            yield grouping[:200]
    for k in range(node.children().size()):
        yield from _grouped_after_patient_join(node.children().apply(k), grouping)


def test_the_funnel_counts_patients_without_reading_their_observations(spark, small_folder):
    plan = _plan(queries.cohort_funnel(spark, small_folder))
    assert "observations.parquet" not in plan


def test_the_sample_export_cleans_only_lines_of_its_patients(spark, small_folder):
    plan = _plan(pipeline(spark, small_folder).sample_resources())
    assert "patients.parquet" not in plan


def test_patients_are_not_broadcast_to_find_orphans(spark, small_folder):
    assert "BroadcastExchange" not in _plan(pipeline(spark, small_folder).repaired_observations)


def _nodes(node, above=()):
    """Every node of a plan before it runs, with the nodes above it."""
    if node.nodeName() == "AdaptiveSparkPlan":
        node = node.initialPlan()
    yield node, above
    for k in range(node.children().size()):
        yield from _nodes(node.children().apply(k), (*above, node))


def _initial(df):
    return _nodes(df._jdf.queryExecution().executedPlan())


@pytest.mark.parametrize("stage", ["patient_bands", "priority_scores"])
def test_the_cohort_is_not_broadcast(spark, small_folder, stage):
    for node, _ in _initial(getattr(pipeline(spark, small_folder), stage)):
        if node.nodeName() == "BroadcastExchange":
            assert "birthdate" not in node.output().toString() and "cvd_status" not in node.output().toString()
            assert "deprivation_decile" not in node.output().toString()


def test_readings_are_shuffled_once_to_be_cleaned(spark, small_folder):
    scans = [
        [n for n in above if n.nodeName() == "Exchange"]
        for node, above in _initial(pipeline(spark, small_folder).observations)
        if "observations.parquet" in node.toString() and node.children().isEmpty() and "VALUE" in node.output().toString()
    ]
    assert [len(exchanges) for exchanges in scans] == [1]


def test_conditions_are_shuffled_once_to_be_cleaned(spark, small_folder):
    scans = [
        [n for n in above if n.nodeName() == "Exchange"]
        for node, above in _initial(pipeline(spark, small_folder).conditions)
        if "/conditions.parquet" in node.toString() and node.children().isEmpty()
    ]
    assert [len(exchanges) for exchanges in scans] == [1]


def test_reading_keys_are_not_shuffled_whole_to_find_repeats(spark, small_folder):
    lines = pipeline(spark, small_folder).raw("observations").withColumn(reconcile.LINE, F.monotonically_increasing_id())
    outcomes = reconcile.observation_outcomes(lines, spark.createDataFrame([("p",)], "patient_id string"))
    exchanges = [node for node, _ in _initial(outcomes) if node.nodeName() == "Exchange"]
    assert exchanges and not any("encounter" in node.output().toString().lower() for node in exchanges)


def test_banded_patients_are_not_broadcast_to_compare_two_runs(spark):
    run = spark.createDataFrame([("p", "NONE", 1, 0)], "patient_id string, cvd_status string, final_band int, breach_count int")
    assert "BroadcastExchange" not in _plan(monitoring.guideline_changes(run, run))


@pytest.mark.parametrize("name", ["patient_bands"])
def test_neither_encounters_nor_readings_are_broadcast(spark, small_folder, name):
    for node, _ in _initial(getattr(queries, name)(spark, small_folder)):
        if node.nodeName() == "BroadcastExchange":
            assert "/encounters.parquet" not in node.toString() and "/observations.parquet" not in node.toString()
