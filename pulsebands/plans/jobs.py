"""Whole jobs: load and clean, cohort, scoring, back-test, drift check, FHIR
export and reporting.

Each job reads a folder of raw extracts and rule tables and writes its
results under an output folder, replacing earlier output. Every stage is
written as Parquet and the next stage reads the written files, so the files
cut the lineage: a lost executor recomputes from the last written table, not
from the raw extracts. All work runs on the executors; the driver only plans
and, for checks, reads a handful of summary rows.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from pulsebands import config as C
from pulsebands.operators import backtest as V
from pulsebands.operators import checks as G
from pulsebands.operators import clean as CL
from pulsebands.operators import cohort as H
from pulsebands.operators import fhir as X
from pulsebands.operators import reports as R
from pulsebands.plans.pipeline import RiskPipeline
from pulsebands.sources import read_table, write_csv_report, write_table

CLEANED_TABLES = ("patients", "conditions", "encounters", "observations", "medications")
SCORE_TABLES = ("monthly_exceedance", "marker_scores", "priority_scores", "temporal_signals", "patient_bands")


class DriftDetected(RuntimeError):
    """Raised by the drift check when any metric fails."""


def _path(out: str, name: str) -> str:
    return os.path.join(out, name)


def _read_all(spark: SparkSession, out: str, names: tuple[str, ...]) -> dict[str, DataFrame]:
    return {n: read_table(spark, _path(out, n)) for n in names}


# -- load and clean -----------------------------------------------------------------


def ehr_ingest_clean(
    spark: SparkSession, source: str, out: str, fmt: str = "parquet", cfg: C.RiskConfig = C.DEFAULT
) -> DataFrame:
    """Type, deduplicate and clean the five extracts and write the cleaned tables.

    The deduplicated patients are written first; every other table starts from that file.

    Readings are sorted by patient, date and encounter within each file: the random ids, which
    take most of its space, then stand next to their repeats and pack well. The
    quality report is computed from the written tables and written beside
    them. Returns the row count of each written table.
    """
    p = RiskPipeline.from_folder(spark, source, cfg, fmt)
    write_table(p.ingested_patients, _path(out, "staging/patients"))
    p.__dict__["ingested_patients"] = read_table(spark, _path(out, "staging/patients"))
    for name, df in p.cleaned_tables().items():
        if name == "observations":
            df = df.sortWithinPartitions("patient_id", "observation_date", "encounter_id")
        write_table(df, _path(out, name))
    written = _read_all(spark, out, CLEANED_TABLES)
    write_table(
        CL.quality_report(
            written["patients"], written["conditions"], written["encounters"], written["observations"], written["medications"]
        ),
        _path(out, "quality_report"),
    )
    parts = [written[n].agg(F.count(F.lit(1)).cast("bigint").alias("n")).select(F.lit(n).alias("tbl"), "n") for n in CLEANED_TABLES]
    counts = parts[0]
    for part in parts[1:]:
        counts = counts.unionByName(part)
    return counts


def cleaned_pipeline(spark: SparkSession, source: str, out: str, cfg: C.RiskConfig = C.DEFAULT, with_cohort: bool = False) -> RiskPipeline:
    """A pipeline over the cleaned tables (and cohort) written under ``out``; rule tables from ``source``."""
    names = CLEANED_TABLES + (("cohort",) if with_cohort else ())
    tables = {n: read_table(spark, _path(out, "patient_cohort" if n == "cohort" else n)) for n in names}
    return RiskPipeline.from_tables(spark, source, tables, cfg)


# -- cohort -------------------------------------------------------------------------


def cohort_build(spark: SparkSession, source: str, out: str, fmt: str = "parquet", cfg: C.RiskConfig = C.DEFAULT) -> DataFrame:
    """Load and clean, then select the cohort and write it. Returns the cohort counts of the written table."""
    ehr_ingest_clean(spark, source, out, fmt, cfg)
    p = cleaned_pipeline(spark, source, out, cfg)
    write_table(p.cohort, _path(out, "patient_cohort"))
    return H.cohort_counts(read_table(spark, _path(out, "patient_cohort")))


# -- scoring ------------------------------------------------------------------------


def score(p: RiskPipeline, spark: SparkSession, out: str) -> None:
    """Write the monthly and marker tables, then the patient-level tables from the written marker scores.

    The readings are rolled up to cohort months once; the monthly and marker
    tables both start from that file.
    """
    write_table(p.cohort_months, _path(out, "staging/cohort_months"))
    p.__dict__["cohort_months"] = read_table(spark, _path(out, "staging/cohort_months"))
    write_table(p.monthly_exceedance, _path(out, "monthly_exceedance"))
    write_table(p.marker_scores, _path(out, "marker_scores"))
    p.__dict__["marker_scores"] = read_table(spark, _path(out, "marker_scores"))
    write_table(p.patient_rollup, _path(out, "patient_rollup"))
    p.__dict__["patient_rollup"] = read_table(spark, _path(out, "patient_rollup"))
    write_table(p.priority_scores, _path(out, "priority_scores"))
    write_table(p.temporal_signals, _path(out, "temporal_signals"))
    write_table(p.patient_bands, _path(out, "patient_bands"))


def scored_pipeline(spark: SparkSession, source: str, out: str, cfg: C.RiskConfig = C.DEFAULT) -> RiskPipeline:
    """A pipeline whose cleaned, cohort and score tables are the ones written under ``out``."""
    p = cleaned_pipeline(spark, source, out, cfg, with_cohort=True)
    for name in SCORE_TABLES + ("patient_rollup",):
        p.__dict__[name] = read_table(spark, _path(out, name))
    return p


RUN_BAND_COLUMNS = ("patient_id", "cvd_status", "final_band", "band_driver_marker", "data_sufficiency_display", "status")


def risk_scoring_run(spark: SparkSession, source: str, out: str, fmt: str = "parquet", cfg: C.RiskConfig = C.DEFAULT) -> DataFrame:
    """Raw extracts to risk bands, writing every intermediate score table. Returns the written bands."""
    cohort_build(spark, source, out, fmt, cfg)
    score(cleaned_pipeline(spark, source, out, cfg, with_cohort=True), spark, out)
    return read_table(spark, _path(out, "patient_bands")).select(*RUN_BAND_COLUMNS)


# -- back-test ----------------------------------------------------------------------


def holdout_backtest(spark: SparkSession, source: str, out: str, fmt: str = "parquet", cfg: C.RiskConfig = C.DEFAULT) -> DataFrame:
    """Score the first months only, watch acute encounters in the rest, report the lift.

    Writes the holdout marker scores and signals as tables, and the counts,
    contingency, lift and full-window validation summary as CSV reports.
    """
    cohort_build(spark, source, out, fmt, cfg)
    p = cleaned_pipeline(spark, source, out, cfg, with_cohort=True)
    p.roll_up_both_windows()
    h = p.holdout
    write_table(h.marker_scores, _path(out, "holdout_marker_scores"))
    h.__dict__["marker_scores"] = read_table(spark, _path(out, "holdout_marker_scores"))
    signals = V.holdout_signals(h.marker_scores, cfg)
    write_table(signals, _path(out, "holdout_signals"))
    signals = read_table(spark, _path(out, "holdout_signals"))
    outcomes = p.outcome_events
    reports = _path(out, "reports")
    write_csv_report(
        V.holdout_counts(h.cohort_months, h.monthly_exceedance, h.marker_scores, signals, outcomes),
        _path(reports, "holdout_counts"),
    )
    write_csv_report(V.holdout_contingency(signals, outcomes), _path(reports, "holdout_contingency"), ["group_label"])
    write_csv_report(V.holdout_lift(signals, outcomes), _path(reports, "holdout_lift"))
    write_csv_report(
        V.validation_summary(p.cohort, p.temporal_signals, outcomes), _path(reports, "validation_summary"), ["display_order"]
    )
    return V.holdout_lift(signals, outcomes)


# -- drift check --------------------------------------------------------------------


def drift_check_job(spark: SparkSession, source: str, out: str, fmt: str = "parquet", cfg: C.RiskConfig = C.DEFAULT) -> DataFrame:
    """Score twice on the same input, snapshot the first run and report the second run's drift.

    The golden snapshot tables and the drift report are written under
    ``out``. Raises ``DriftDetected`` when any metric fails; the report is
    written first, so the failing rows can be read.
    """
    first, second = _path(out, "first_run"), _path(out, "second_run")
    risk_scoring_run(spark, source, first, fmt, cfg)
    one = scored_pipeline(spark, source, first, cfg)
    golden = G.golden_snapshot(one.marker_scores, one.priority_scores, one.patient_bands, one.temporal_signals)
    for layer, df in golden.items():
        write_table(df, _path(out, f"golden/{layer}"))
    golden = {layer: read_table(spark, _path(out, f"golden/{layer}")) for layer in golden}
    risk_scoring_run(spark, source, second, fmt, cfg)
    two = scored_pipeline(spark, source, second, cfg)
    current = {"markers": two.marker_scores, "priority": two.priority_scores, "bands": two.patient_bands, "temporal": two.temporal_signals}
    write_table(G.drift_report(current, golden), _path(out, "drift_report"))
    report = read_table(spark, _path(out, "drift_report"))
    failed = report.filter(F.col("result") != "PASS").select("layer", "metric").collect()
    if failed:
        raise DriftDetected("drift in " + ", ".join(f"{r['layer']}.{r['metric']}" for r in failed))
    return report


# -- FHIR export --------------------------------------------------------------------


def fhir_export_job(
    spark: SparkSession,
    source: str,
    out: str,
    fmt: str = "parquet",
    cfg: C.RiskConfig = C.DEFAULT,
    export: C.ExportConfig = C.DEFAULT_EXPORT,
) -> DataFrame:
    """Score, build every resource of every cohort patient, split into parts and write each part as Bundles.

    Returns resource counts per part and type, read back from the written bundles.
    """
    risk_scoring_run(spark, source, out, fmt, cfg)
    p = scored_pipeline(spark, source, out, cfg)
    write_table(p.export_roster, _path(out, "export_roster"))
    roster = read_table(spark, _path(out, "export_roster"))
    places = X.bundle_places(roster, export.parts, export.patients_per_bundle)
    resources = X.fhir_resources(
        roster, p.conditions, p.observations, p.medications, p.encounters, p.thresholds, p.cohort_codes, export, places
    )
    entries = X.bundle_entries(resources, export.base_url)
    bundles = _path(out, "bundles")
    X.write_bundles(entries, bundles, export.bundle_id, export.bundle_time, export.compression)
    return X.written_resource_counts(spark, bundles)


# -- reports ------------------------------------------------------------------------

FUNNEL_SCHEMA = T.StructType(
    [
        T.StructField("stage_order", T.IntegerType()),
        T.StructField("stage", T.StringType()),
        T.StructField("n", T.LongType()),
    ]
)


def reporting_export_job(spark: SparkSession, source: str, out: str, fmt: str = "parquet", cfg: C.RiskConfig = C.DEFAULT) -> DataFrame:
    """Score, then write the summary reports and drill-down tables as CSV with headers.

    Summaries (a few rows each) are one CSV file each. The drill-down tables
    have a row per patient, marker or month, so they are written by all
    executors as a folder of CSV files with a header each, sorted by key.
    Returns the cohort funnel read back from its file.
    """
    risk_scoring_run(spark, source, out, fmt, cfg)
    p = scored_pipeline(spark, source, out, cfg)
    reports = _path(out, "reports")
    write_csv_report(R.cohort_funnel(p.patients, p.cohort, p.priority_scores, p.temporal_signals), _path(reports, "cohort_funnel"), ["stage_order"])
    write_csv_report(R.band_migration(p.patient_bands, cfg), _path(reports, "band_migration"), ["final_adjustment"])
    write_csv_report(R.driver_comparison(p.priority_scores, p.patient_bands), _path(reports, "driver_comparison"), ["comparison", "marker"])
    write_csv_report(R.band_distribution(p.patient_bands, cfg), _path(reports, "band_distribution"), ["final_band"])
    drill_down = {
        "patient_summary": (R.patient_summary(p.patient_bands, p.priority_scores, p.temporal_signals), ["patient_id"]),
        "marker_detail": (R.marker_detail(p.marker_scores, cfg), ["patient_id", "marker_name"]),
        "monthly_series": (R.monthly_series(p.monthly_exceedance), ["patient_id", "series", "score_month"]),
    }
    for name, (df, keys) in drill_down.items():
        df.orderBy(*keys).write.mode("overwrite").option("header", True).csv(_path(reports, name))
    return spark.read.schema(FUNNEL_SCHEMA).option("header", True).csv(_path(reports, "cohort_funnel"))
