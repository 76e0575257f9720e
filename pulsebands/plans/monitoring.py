"""Monitoring jobs: bands at past snapshots, bands under other guideline thresholds, and months restated by late lines."""

from __future__ import annotations

import dataclasses
import datetime as dt
import os
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from pulsebands import config as C
from pulsebands.functions.parsing import iso_date
from pulsebands.operators import clean as CL
from pulsebands.operators import ingest as I
from pulsebands.operators import monitoring as M
from pulsebands.operators import scoring as S
from pulsebands.plans.pipeline import RiskPipeline
from pulsebands.session import materialize
from pulsebands.sources import ExtractSource, read_table, write_table

HISTORY_COLUMNS = ("patient_id", "cvd_status", "final_band", "band_driver_marker", "data_sufficiency_display", "status")


class KnownOn(ExtractSource):
    """The extracts as they were known at the end of a day (UTC).

    ``readings`` may hold the reading lines that matter, so that runs for several days share one read of the extract.
    """

    def __init__(self, spark: SparkSession, root: str, day: dt.date, fmt: str = "parquet", readings: DataFrame | None = None):
        super().__init__(spark, root, fmt)
        self.day = day
        self.readings = readings

    def extract(self, name: str) -> DataFrame:
        lines = self.readings if name == "observations" and self.readings is not None else super().extract(name)
        if name in ("encounters", "observations"):
            return lines.filter(F.col("extracted_at").isNull() | (M.utc_day("extracted_at") <= F.lit(self.day)))
        if name == "conditions":
            begun = ~F.coalesce(iso_date("START") > F.lit(self.day), F.lit(False))
            ended_later = F.coalesce(iso_date("STOP") > F.lit(self.day), F.lit(False))
            return lines.filter(begun).withColumn("STOP", F.when(ended_later, "").otherwise(F.col("STOP")))
        return lines


def snapshot_config(day: dt.date, cfg: C.RiskConfig = C.DEFAULT) -> C.RiskConfig:
    """The rules with another snapshot day and the year up to it as window."""
    start = day.replace(year=day.year - 1, day=28) if (day.month, day.day) == (2, 29) else day.replace(year=day.year - 1)
    return dataclasses.replace(cfg, snapshot_date=day, window_start=start, window_end=day)


def scored_lines(spark: SparkSession, source: str, snapshots: Sequence[dt.date], fmt: str, cfg: C.RiskConfig) -> DataFrame:
    """The reading lines that can be scored on any of the days, as delivered, written once."""
    windows = [snapshot_config(day, cfg) for day in snapshots]
    # A date the day before birth moves forward by one day.
    start = min(w.window_start for w in windows) - dt.timedelta(days=1)
    dated = iso_date("DATE").between(F.lit(start), F.lit(max(w.window_end for w in windows)))
    lines = ExtractSource(spark, source, fmt).extract("observations")
    return materialize(lines.filter(F.col("CODE").isin(*C.SCORED_MARKERS) & dated), "scored-lines")


def band_history(
    spark: SparkSession, source: str, out: str, snapshots: Sequence[dt.date], fmt: str = "parquet", cfg: C.RiskConfig = C.DEFAULT
) -> DataFrame:
    """Band all patients on each snapshot day from what was known then, and return the history table under ``out``.

    Each snapshot is a folder of the table, so running one again replaces its
    rows and leaves the others.
    """
    readings = scored_lines(spark, source, snapshots, fmt, cfg) if len(snapshots) > 1 else None
    for day in snapshots:
        p = RiskPipeline(KnownOn(spark, source, day, fmt, readings), snapshot_config(day, cfg))
        write_table(p.patient_bands.select(*HISTORY_COLUMNS), os.path.join(out, f"snapshot_date={day.isoformat()}"))
    bands = "patient_id string, cvd_status string, final_band int, band_driver_marker string, data_sufficiency_display string, status string"
    return spark.read.schema(T.StructType.fromDDL(f"{bands}, snapshot_date date")).parquet(out).select("snapshot_date", *HISTORY_COLUMNS)


def band_outcomes(
    spark: SparkSession, source: str, out: str, cutoffs: Sequence[dt.date], fmt: str = "parquet", cfg: C.RiskConfig = C.DEFAULT
) -> DataFrame:
    """Band patients on each cutoff from what was known then, and compare the bands by the acute encounters of the next year.

    Every banded patient's first acute encounter, whenever its line arrived, is written under ``out/outcomes``.
    """
    banded = band_history(spark, source, os.path.join(out, "bands"), cutoffs, fmt, cfg).select("snapshot_date", "patient_id", "final_band")
    encounters = RiskPipeline.from_folder(spark, source, cfg, fmt).encounters_with_orphans
    days = spark.createDataFrame([(day,) for day in cutoffs], "snapshot_date date")
    events = M.acute_after(encounters, days, cfg)
    write_table(banded.join(events, ["patient_id", "snapshot_date"], "left"), os.path.join(out, "outcomes"))
    return M.band_outcome_rates(read_table(spark, os.path.join(out, "outcomes")))


def band_survival(spark: SparkSession, source: str, day: dt.date, fmt: str = "parquet", cfg: C.RiskConfig = C.DEFAULT) -> DataFrame:
    """How long patients stay free of acute encounters in the year after ``day``, per band known on that day."""
    banded = RiskPipeline(KnownOn(spark, source, day, fmt), snapshot_config(day, cfg)).patient_bands.select("patient_id", "final_band")
    p = RiskPipeline.from_folder(spark, source, cfg, fmt)
    events = M.acute_after(p.encounters_with_orphans, spark.createDataFrame([(day,)], "snapshot_date date"), cfg)
    return M.survival_curve(M.follow_up(banded, p.patient_demographics, events, day))


def band_transitions(p: RiskPipeline, history: DataFrame, previous: dt.date) -> DataFrame:
    """Changes from a stored snapshot to the run ``p``."""
    return M.band_transitions(history.filter(F.col("snapshot_date") == F.lit(previous)), p.patient_bands)


def replaced_thresholds(thresholds: DataFrame, replacements: DataFrame) -> DataFrame:
    """The thresholds with all rows of the markers in ``replacements`` replaced."""
    kept = thresholds.join(F.broadcast(replacements.select("loinc_code").distinct()), "loinc_code", "left_anti")
    return kept.unionByName(replacements, allowMissingColumns=True)


def guideline_change(p: RiskPipeline, replacements: DataFrame, out: str) -> DataFrame:
    """Score the readings of ``p`` under its thresholds and under changed ones; count who moves between bands.

    The readings are rolled up to months once. Both bands of every patient
    are written under ``out``; nothing of the regular run is touched.
    """
    months = materialize(S.month_rollup(p.flagged_readings), "months")
    for name, thresholds in (("before", p.thresholds), ("after", replaced_thresholds(p.thresholds, replacements))):
        run = p.with_config(p.cfg)
        run.__dict__["thresholds"] = thresholds
        run.__dict__["cohort_months"] = S.cohort_months(months, p.cohort, thresholds)
        breaches = run.priority_scores.select("patient_id", "breach_count")
        bands = run.patient_bands.select("patient_id", "cvd_status", "final_band").join(breaches, "patient_id", "left")
        write_table(bands, os.path.join(out, name))
    return M.guideline_changes(*(read_table(p.spark, os.path.join(out, name)) for name in ("before", "after")))


def known_when_reported(arrival: str, day: str) -> Column:
    """Whether a line arrived before the end (UTC) of the month after ``day``, when the month of that day is first reported."""
    end = F.add_months(F.trunc(day, "MM"), 2)
    return F.coalesce(M.utc_day(arrival) < end, F.lit(True))


def reported_exceedance(p: RiskPipeline) -> DataFrame:
    """Monthly exceedance as first reported: every month from the lines that had arrived by the end of the next.

    Each line is held against the end that applies to its own month, so all months come from one
    pass over the readings. The repair of dates before birth can move a line to another
    month, and repeats are removed among the lines then known.
    """
    lines = S.window_candidates(I.type_observations(p.raw("observations")), p.cfg)
    repaired = CL.repair_prebirth_dates(lines.withColumn("given_date", F.col("observation_date")), p.ingested_patients)
    known = repaired.filter(known_when_reported("extracted_at", "observation_date"))
    known = I.dedup_observations(known.withColumn("observation_date", F.col("given_date")).drop("given_date"))
    readings = S.window_readings(CL.clean_observations(CL.redated_observations(known, p.ingested_patients)), p.cfg)
    encounters = CL.drop_orphans(p.ingested_encounters, p.ingested_patients)
    flagged = S.acute_encounter_flag(
        readings, encounters, p.cfg, known_when_reported("extracted_at", "observation_date"), ("extracted_at",)
    )
    return S.monthly_exceedance(S.cohort_months(S.month_rollup(flagged), p.cohort, p.thresholds))


def exceedance_restatement(p: RiskPipeline) -> DataFrame:
    """How often lines that arrived late changed monthly values already reported."""
    return M.exceedance_changes(reported_exceedance(p), p.monthly_exceedance)
