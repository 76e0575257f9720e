"""Audits: what became of the lines of a load, and whether exported bundles hold together."""

from __future__ import annotations

import os
from collections.abc import Mapping

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from pulsebands.operators import fhir as X
from pulsebands.operators import reconcile as RC
from pulsebands.sources import ExtractSource, read_table, write_table

EXTRACTS = ("patients", "encounters", "observations", "conditions", "medications")


class LinesUnaccounted(RuntimeError):
    """Raised when the lines of a table don't add up."""


class BundleCheckFailed(RuntimeError):
    """Raised when exported bundles can't be handed over."""


def check_line_sums(report: DataFrame, expected: Mapping[str, int], outcome: str | None = None) -> None:
    """Raise if a table's lines (with one outcome, or all) are not as many as expected."""
    rows = report if outcome is None else report.filter(F.col("outcome") == outcome)
    found = {r["tbl"]: r["n"] for r in rows.groupBy("tbl").agg(F.sum("n").alias("n")).collect()}
    wrong = [f"{tbl}: {found.get(tbl, 0)} of {n}" for tbl, n in expected.items() if found.get(tbl, 0) != n]
    if wrong:
        raise LinesUnaccounted(f"{outcome or 'accounted'} lines are not those expected in " + ", ".join(wrong))


def load_reconciliation(spark: SparkSession, source: str, out: str, loaded: DataFrame | None = None, fmt: str = "parquet") -> DataFrame:
    """Account for every line of the five extracts, and keep the dropped ones.

    Returns lines and patients per table and outcome. Dropped lines are written
    unchanged, with table and outcome, under ``out/quarantine``, a folder for each
    table. ``loaded`` are the row counts (tbl, n) that the load itself
    reported. The run fails if the outcomes of a table don't add up to
    its lines, or the kept ones not to what was loaded; the report is written first.
    """
    extracts = ExtractSource(spark, source, fmt)
    patients = None
    for name in EXTRACTS:
        lines_path, outcomes_path = (os.path.join(out, kind, f"tbl={name}") for kind in ("lines", "outcomes"))
        # Lines are written once with their numbers, as a number must mean the same line in every later step.
        write_table(extracts.extract(name).withColumn(RC.LINE, F.monotonically_increasing_id()), lines_path)
        lines = read_table(spark, lines_path)
        if name == "patients":
            write_table(RC.patient_outcomes(lines), outcomes_path)
            patients = read_table(spark, outcomes_path).filter(F.col("outcome") == RC.KEPT).select("patient_id")
        else:
            decide = getattr(RC, f"{name[:-1]}_outcomes")
            write_table(decide(lines, patients), outcomes_path)
        dropped = read_table(spark, outcomes_path).filter(F.col("outcome") != RC.KEPT).select(RC.LINE, "outcome")
        quarantined = lines.join(dropped, RC.LINE).drop(RC.LINE)
        write_table(quarantined, os.path.join(out, "quarantine", f"tbl={name}"))
    write_table(RC.outcome_counts(read_table(spark, os.path.join(out, "outcomes"))), os.path.join(out, "report"))
    report = read_table(spark, os.path.join(out, "report"))

    check_line_sums(report, {name: extracts.extract(name).count() for name in EXTRACTS})
    in_quarantine = {name: read_table(spark, os.path.join(out, "quarantine", f"tbl={name}")).count() for name in EXTRACTS}
    check_line_sums(report.filter(F.col("outcome") != RC.KEPT), in_quarantine)
    if loaded is not None:
        check_line_sums(report, {r["tbl"]: r["n"] for r in loaded.collect()}, RC.KEPT)  # a row for each table
    return report


def bundle_check(spark: SparkSession, bundles: str, out: str) -> DataFrame:
    """Read exported bundles back and check that ids are unique and references lead somewhere.

    Returns entries, repeated URLs and missing subjects and encounters per
    part and resource type. References without a target are written under
    ``out/dangling_references``. The run fails on an unreadable bundle, a
    repeated URL or a missing subject; an encounter may be missing, as only the latest are exported.
    """
    entries, unreadable = X.read_bundles(spark, bundles)
    n_unreadable = unreadable.count()
    if n_unreadable:
        raise BundleCheckFailed(f"{n_unreadable} bundles are no readable collection")
    write_table(entries, os.path.join(out, "entries"))
    entries = read_table(spark, os.path.join(out, "entries"))
    write_table(X.dangling_references(entries), os.path.join(out, "dangling_references"))
    dangling = read_table(spark, os.path.join(out, "dangling_references"))
    write_table(X.bundle_report(entries, dangling), os.path.join(out, "report"))
    report = read_table(spark, os.path.join(out, "report"))
    failed = report.filter("repeated_urls > 0 OR missing_subjects > 0").collect()  # a row for each part and type
    if failed:
        raise BundleCheckFailed("repeated URLs or missing subjects in " + ", ".join(f"part {r['part']} {r['resource_type']}" for r in failed))
    return report
