"""Named queries over a folder of raw extracts and rule tables.

Each function takes ``(spark, folder)``, builds the run graph over the
extracts in ``folder`` and returns one result table as a lazy DataFrame with
a fixed column list. Nothing is collected; Catalyst prunes every stage and
column a query does not use, so a narrow query reads only what it needs.
"""

from __future__ import annotations

import dataclasses
import datetime as dt
import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from pulsebands import config as C
from pulsebands.operators import clean as CL
from pulsebands.operators import cohort as H
from pulsebands.operators import ingest as I
from pulsebands.operators import backtest as V
from pulsebands.operators import monitoring as M
from pulsebands.operators import reports as R
from pulsebands.operators import scoring as S
from pulsebands.operators import timeline as TL
from pulsebands.plans import audit as AU
from pulsebands.plans import jobs as J
from pulsebands.plans import monitoring as PM
from pulsebands.plans import second_site as SS
from pulsebands.plans.pipeline import RiskPipeline
from pulsebands.session import materialize, run_dir
from pulsebands.sources.extracts import read_extract
from pulsebands.sources import read_table, write_csv_report, write_table
from pulsebands import streaming as ST


def pipeline(spark: SparkSession, folder: str) -> RiskPipeline:
    return RiskPipeline.from_folder(spark, folder)


# -- ingest -------------------------------------------------------------------


def ingest_patients(spark: SparkSession, folder: str) -> DataFrame:
    return pipeline(spark, folder).ingested_patients.select(
        "patient_id", "nhs_number_hash", "birthdate", "deathdate", "sex", "race", "ethnicity", "income",
        "city", "state", "line_no",
    )


def ingest_encounters(spark: SparkSession, folder: str) -> DataFrame:
    return pipeline(spark, folder).ingested_encounters.select(
        "encounter_id", "patient_id", "encounter_date", "encounter_end", "encounter_class", "reason_code",
        "reason_description",
    )


INGESTED_OBSERVATION_COLUMNS = (
    "observation_id", "patient_id", "encounter_id", "observation_date", "category", "loinc_code", "description",
    "value", "value_numeric", "value_categorical", "units", "observation_type",
)


def ingest_observations(spark: SparkSession, folder: str) -> DataFrame:
    return pipeline(spark, folder).ingested_observations.select(*INGESTED_OBSERVATION_COLUMNS)


def ingest_conditions(spark: SparkSession, folder: str) -> DataFrame:
    return pipeline(spark, folder).ingested_conditions.select(
        "condition_id", "patient_id", "encounter_id", "snomed_code", "snomed_description", "condition_name",
        "onset_date", "recorded_date", "resolution_date",
    )


def ingest_medications(spark: SparkSession, folder: str) -> DataFrame:
    return pipeline(spark, folder).ingested_medications


def terminology_merge(spark: SparkSession, folder: str) -> DataFrame:
    return pipeline(spark, folder).code_map


def table_row_counts(spark: SparkSession, folder: str) -> DataFrame:
    p = pipeline(spark, folder)
    names = ("patients", "encounters", "observations", "conditions", "medications")
    return I.table_row_counts({n: p.raw(n) for n in names})


# -- cleaning -----------------------------------------------------------------


def drop_orphans(spark: SparkSession, folder: str) -> DataFrame:
    p = pipeline(spark, folder)
    facts = {
        "conditions": p.ingested_conditions,
        "encounters": p.ingested_encounters,
        "observations": p.ingested_observations,
        "medications": p.ingested_medications,
    }
    return CL.orphan_counts(facts, p.ingested_patients)


def drop_inverted_intervals(spark: SparkSession, folder: str) -> DataFrame:
    return pipeline(spark, folder).medications.select(
        "patient_id", "medication_code", "start_date", "stop_date", "dispenses", "total_cost"
    )


def repair_prebirth_dates(spark: SparkSession, folder: str) -> DataFrame:
    return pipeline(spark, folder).repaired_observations.select("observation_id", "patient_id", "observation_date")


def blank_to_null(spark: SparkSession, folder: str) -> DataFrame:
    return pipeline(spark, folder).encounters.select("encounter_id", "encounter_class", "reason_code", "reason_description")


def active_flags(spark: SparkSession, folder: str) -> DataFrame:
    return pipeline(spark, folder).conditions.select("condition_id", "patient_id", "snomed_code", "is_active")


def encounter_status_class(spark: SparkSession, folder: str) -> DataFrame:
    return pipeline(spark, folder).encounters.select("encounter_id", "encounter_class", "fhir_status", "fhir_class")


def terminology_enrich(spark: SparkSession, folder: str) -> DataFrame:
    return pipeline(spark, folder).enriched_conditions.select(
        "condition_id", "snomed_code", "icd10_code", "icd10_desc", "snomed_description_corrected"
    )


def observation_status(spark: SparkSession, folder: str) -> DataFrame:
    return pipeline(spark, folder).observations.select("observation_id", "observation_status")


def patient_age_decile(spark: SparkSession, folder: str) -> DataFrame:
    return pipeline(spark, folder).patients.select("patient_id", "age", "deprivation_decile")


def first_observation_date(spark: SparkSession, folder: str) -> DataFrame:
    return pipeline(spark, folder).patients.select("patient_id", "observation_window_start")


def plausibility_rules(spark: SparkSession, folder: str) -> DataFrame:
    return pipeline(spark, folder).observations.select("observation_id", "loinc_code", "value_numeric", "value_excluded")


def condition_category(spark: SparkSession, folder: str) -> DataFrame:
    return pipeline(spark, folder).conditions.select("condition_id", "snomed_code", "complication_category", "icd10_code")


def quality_report(spark: SparkSession, folder: str) -> DataFrame:
    p = pipeline(spark, folder)
    return CL.quality_report(
        p.patient_demographics, p.conditions, p.encounters_with_orphans, p.observations_with_orphans, p.medications_with_orphans,
        known=p.ingested_patients,
    )


# -- cohort -------------------------------------------------------------------


def qualifying_patients(spark: SparkSession, folder: str) -> DataFrame:
    return H.qualifying_patients(pipeline(spark, folder).condition_flags)


def eligible_patients(spark: SparkSession, folder: str) -> DataFrame:
    return H.eligible_patients(pipeline(spark, folder).condition_flags)


def cvd_status(spark: SparkSession, folder: str) -> DataFrame:
    return H.cvd_status(pipeline(spark, folder).condition_flags)


def condition_burden(spark: SparkSession, folder: str) -> DataFrame:
    return H.condition_burden(pipeline(spark, folder).condition_flags)


def patient_cohort(spark: SparkSession, folder: str) -> DataFrame:
    return pipeline(spark, folder).cohort


def cohort_counts(spark: SparkSession, folder: str) -> DataFrame:
    return H.cohort_counts(pipeline(spark, folder).cohort)


# -- scoring ------------------------------------------------------------------


def scoring_window(spark: SparkSession, folder: str) -> DataFrame:
    return pipeline(spark, folder).scoring_window


def patient_thresholds(spark: SparkSession, folder: str) -> DataFrame:
    p = pipeline(spark, folder)
    return S.patient_thresholds(p.cohort, p.thresholds).select(
        "patient_id", "loinc_code", "t_value"
    )


def monthly_exceedance(spark: SparkSession, folder: str) -> DataFrame:
    return pipeline(spark, folder).monthly_exceedance


def data_sufficiency(spark: SparkSession, folder: str) -> DataFrame:
    return pipeline(spark, folder).marker_aggregates.select(
        "patient_id", "loinc_code", "observation_count", "months_with_data", "total_months", "data_tier",
        "observation_coverage", "marker_sufficiency",
    )


def _thresholded(df: DataFrame) -> DataFrame:
    return df.filter(F.col("loinc_code").isin(*C.THRESHOLDED_MARKERS))


def marker_severity(spark: SparkSession, folder: str) -> DataFrame:
    return _thresholded(pipeline(spark, folder).marker_aggregates).select(
        "patient_id", "loinc_code", "mean_x", "threshold_applied", "mean_i"
    )


def marker_trajectory(spark: SparkSession, folder: str) -> DataFrame:
    return _thresholded(pipeline(spark, folder).marker_aggregates).select(
        "patient_id", "loinc_code", "trajectory_raw", "trajectory"
    )


def marker_variance(spark: SparkSession, folder: str) -> DataFrame:
    return _thresholded(pipeline(spark, folder).marker_aggregates).select("patient_id", "loinc_code", "variance_score")


def egfr_summary(spark: SparkSession, folder: str) -> DataFrame:
    return (
        pipeline(spark, folder)
        .marker_scores.filter(F.col("loinc_code") == C.EGFR)
        .select(
            "patient_id", "marker_name", "mean_x", "data_tier", "observation_count", "months_with_data",
            "threshold_applied", "mean_i", "trajectory", "variance_score", "threshold_version",
        )
    )


def marker_system_flags(spark: SparkSession, folder: str) -> DataFrame:
    return _thresholded(pipeline(spark, folder).marker_scores).select(
        "patient_id", "loinc_code", "system_trajectory", "system_variance"
    )


def marker_scores(spark: SparkSession, folder: str) -> DataFrame:
    return pipeline(spark, folder).marker_scores.select(*S.MARKER_SCORE_COLUMNS)


def breach_summary(spark: SparkSession, folder: str) -> DataFrame:
    return S.breach_summary(pipeline(spark, folder).patient_rollup)


def worst_marker(spark: SparkSession, folder: str) -> DataFrame:
    return S.worst_marker(pipeline(spark, folder).patient_rollup)


def priority_scores(spark: SparkSession, folder: str) -> DataFrame:
    return pipeline(spark, folder).priority_scores


def system_trajectory(spark: SparkSession, folder: str) -> DataFrame:
    return S.system_trajectory(pipeline(spark, folder).patient_rollup)


def system_variance(spark: SparkSession, folder: str) -> DataFrame:
    return S.system_variance(pipeline(spark, folder).patient_rollup)


def temporal_signals(spark: SparkSession, folder: str) -> DataFrame:
    return pipeline(spark, folder).temporal_signals


# -- banding ------------------------------------------------------------------


def marker_tiers(spark: SparkSession, folder: str) -> DataFrame:
    return pipeline(spark, folder).marker_tiers.select("patient_id", "marker_name", "tier")


def patient_tiers(spark: SparkSession, folder: str) -> DataFrame:
    from pulsebands.operators.bands import PATIENT_TIER_COLUMNS

    return pipeline(spark, folder).patient_tiers.select(*PATIENT_TIER_COLUMNS)


def dynamic_band(spark: SparkSession, folder: str) -> DataFrame:
    return pipeline(spark, folder).dynamic_band.select("patient_id", "dynamic_base_band", "band_driver_marker")


def bmi_floor(spark: SparkSession, folder: str) -> DataFrame:
    return pipeline(spark, folder).bmi_floor.select(
        "patient_id", "dynamic_base_band", "bmi_floor", "base_band", "band_driver_marker"
    )


def band_adjustment(spark: SparkSession, folder: str) -> DataFrame:
    return pipeline(spark, folder).band_adjustment.select(
        "patient_id", "base_band", "trajectory_adjust", "variance_adjust", "interim_band", "capped_band", "final_band"
    )


def patient_bands(spark: SparkSession, folder: str) -> DataFrame:
    from pulsebands.operators.bands import BAND_COLUMNS

    return pipeline(spark, folder).patient_bands.select(*BAND_COLUMNS)


# -- back-test ----------------------------------------------------------------


def holdout_marker_scores(spark: SparkSession, folder: str) -> DataFrame:
    return pipeline(spark, folder).holdout.marker_scores.select(*V.HOLDOUT_SCORE_COLUMNS)


def holdout_signals(spark: SparkSession, folder: str) -> DataFrame:
    return pipeline(spark, folder).holdout_signals


def outcome_events(spark: SparkSession, folder: str) -> DataFrame:
    return pipeline(spark, folder).outcome_events


def holdout_counts(spark: SparkSession, folder: str) -> DataFrame:
    p = pipeline(spark, folder)
    p.roll_up_both_windows()
    h = p.holdout
    return V.holdout_counts(h.cohort_months, h.monthly_exceedance, h.marker_scores, p.holdout_signals, p.outcome_events)


def holdout_prevalence(spark: SparkSession, folder: str) -> DataFrame:
    return V.holdout_prevalence(pipeline(spark, folder).holdout_signals)


def holdout_contingency(spark: SparkSession, folder: str) -> DataFrame:
    p = pipeline(spark, folder)
    return V.holdout_contingency(p.holdout_signals, p.outcome_events)


def holdout_lift(spark: SparkSession, folder: str) -> DataFrame:
    p = pipeline(spark, folder)
    return V.holdout_lift(p.holdout_signals, p.outcome_events)


def holdout_cohort_comparison(spark: SparkSession, folder: str) -> DataFrame:
    p = pipeline(spark, folder)
    return V.holdout_cohort_comparison(p.cohort, p.holdout_signals, p.outcome_events)


def holdout_vs_full(spark: SparkSession, folder: str) -> DataFrame:
    p = pipeline(spark, folder)
    p.roll_up_both_windows()
    return V.holdout_vs_full(p.holdout_signals, p.temporal_signals)


def holdout_flagged_patients(spark: SparkSession, folder: str) -> DataFrame:
    p = pipeline(spark, folder)
    return V.holdout_flagged_patients(p.cohort, p.holdout_signals, p.outcome_events)


def validation_summary(spark: SparkSession, folder: str) -> DataFrame:
    """Write the summary as a CSV report (with a header) under a new run folder and return it."""
    p = pipeline(spark, folder)
    summary = V.validation_summary(p.cohort, p.temporal_signals, p.outcome_events)
    path = os.path.join(run_dir(spark, "validation-summary"), "validation_summary")
    write_csv_report(summary, path, ["display_order"])
    return spark.read.schema(summary.schema).option("header", True).csv(path)


# -- regression checks --------------------------------------------------------


# -- reports ------------------------------------------------------------------


def cohort_funnel(spark: SparkSession, folder: str) -> DataFrame:
    p = pipeline(spark, folder)
    # Two stages count what is made of the roll-up, so it is written once; the patients are counted without their readings.
    p.__dict__["patient_rollup"] = materialize(p.patient_rollup, "patient-rollup")
    return R.cohort_funnel(p.patient_demographics, p.cohort, p.priority_scores, p.temporal_signals)


def band_migration(spark: SparkSession, folder: str) -> DataFrame:
    return R.band_migration(pipeline(spark, folder).patient_bands)


def driver_comparison(spark: SparkSession, folder: str) -> DataFrame:
    p = pipeline(spark, folder)
    return R.driver_comparison(p.priority_scores, p.patient_bands)


def band_distribution(spark: SparkSession, folder: str) -> DataFrame:
    return R.band_distribution(pipeline(spark, folder).patient_bands)


def patient_summary(spark: SparkSession, folder: str) -> DataFrame:
    p = pipeline(spark, folder)
    return R.patient_summary(p.patient_bands, p.priority_scores, p.temporal_signals)


def marker_detail(spark: SparkSession, folder: str) -> DataFrame:
    return R.marker_detail(pipeline(spark, folder).marker_scores)


def monthly_series(spark: SparkSession, folder: str) -> DataFrame:
    return R.monthly_series(pipeline(spark, folder).monthly_exceedance)


# Default search fragment: padded and upper-case, since the search trims and ignores case.
DEFAULT_SEARCH = " 0A "


def patient_search(spark: SparkSession, folder: str, q: str = DEFAULT_SEARCH) -> DataFrame:
    return R.patient_search(patient_summary(spark, folder), q)


# -- FHIR export --------------------------------------------------------------


def export_pipeline(spark: SparkSession, folder: str) -> RiskPipeline:
    """The run graph with its export roster written to the shared folder.

    Every resource builder and the bundle split meet the roster, which
    depends on the whole scoring chain; writing it once to the shared folder
    computes that chain once and cuts the lineage each builder would
    otherwise carry.
    """
    p = pipeline(spark, folder)
    p.__dict__["export_roster"] = materialize(p.export_roster, "export-roster")
    return p


# -- monitoring -----------------------------------------------------------------


def _conditions_by_extract(p: RiskPipeline) -> dict[str, DataFrame]:
    """Cleaned conditions of the main extract and of the second site's problem list, which is laid out alike."""
    raw = {name: read_extract(p.spark, p.source.path(name), "conditions", p.source.fmt) for name in ("conditions", "problem_list")}
    return {
        name: CL.clean_conditions(CL.enriched_conditions(I.ingest_conditions(lines), p.ingested_patients, p.code_map))
        for name, lines in raw.items()
    }


def terminology_coverage(spark: SparkSession, folder: str) -> DataFrame:
    p = pipeline(spark, folder)
    return M.terminology_coverage(_conditions_by_extract(p), p.raw_code_map)


def unmapped_condition_codes(spark: SparkSession, folder: str) -> DataFrame:
    p = pipeline(spark, folder)
    return M.unmapped_condition_codes(_conditions_by_extract(p), p.raw_code_map)


def late_arrival_profile(spark: SparkSession, folder: str) -> DataFrame:
    p = pipeline(spark, folder)
    return M.late_arrival_profile({"observations": (p.raw("observations"), "DATE"), "encounters": (p.raw("encounters"), "START")})


def cleaning_completeness(spark: SparkSession, folder: str) -> DataFrame:
    p = pipeline(spark, folder)
    return M.cleaning_completeness(p.patients, p.encounters, p.medications, p.conditions)


def marker_unit_profile(spark: SparkSession, folder: str) -> DataFrame:
    return M.marker_unit_profile(pipeline(spark, folder).observations)


def reading_recall_list(spark: SparkSession, folder: str) -> DataFrame:
    p = pipeline(spark, folder)
    return M.reading_recall_list(p.cohort, p.patient_demographics, p.observations_with_orphans, p.scoring_window, p.cfg)


# The 6th of each month of the year up to the snapshot.
HISTORY_SNAPSHOTS = tuple(dt.date(2025 + (4 + k) // 12, (4 + k) % 12 + 1, 6) for k in range(12))
PREVIOUS_SNAPSHOT = dt.date(2026, 1, 6)


def band_history_job(spark: SparkSession, folder: str) -> DataFrame:
    return PM.band_history(spark, folder, run_dir(spark, "band-history"), HISTORY_SNAPSHOTS)


def band_transitions(spark: SparkSession, folder: str) -> DataFrame:
    """Changes of band from the stored bands of the previous quarter to this run."""
    history = PM.band_history(spark, folder, run_dir(spark, "previous-bands"), [PREVIOUS_SNAPSHOT])
    return PM.band_transitions(pipeline(spark, folder), history, PREVIOUS_SNAPSHOT)


def guideline_change_run(spark: SparkSession, folder: str) -> DataFrame:
    """What a systolic target of 130 for patients with cardiovascular disease would change."""
    p = pipeline(spark, folder)
    systolic = p.thresholds.filter(F.col("loinc_code") == C.SBP).dropDuplicates(["loinc_code"]).drop("cvd_status", "t_value")
    targets = F.expr("inline(array(named_struct('cvd_status', 'CVD', 't_value', 130D), named_struct('cvd_status', 'NONE', 't_value', 140D)))")
    return PM.guideline_change(p, systolic.select("*", targets), run_dir(spark, "guideline-change"))


def exceedance_restatement(spark: SparkSession, folder: str) -> DataFrame:
    """Reported monthly values against those over all lines."""
    return PM.exceedance_restatement(pipeline(spark, folder))


def care_episodes(spark: SparkSession, folder: str) -> DataFrame:
    return TL.care_episodes(pipeline(spark, folder).encounters)


def last_reading_before_event(spark: SparkSession, folder: str) -> DataFrame:
    p = pipeline(spark, folder)
    return TL.last_reading_before_event(p.encounters, p.observations)


def readings_under_medication(spark: SparkSession, folder: str) -> DataFrame:
    p = pipeline(spark, folder)
    return TL.readings_under_medication(p.medications_with_orphans, p.observations_with_orphans, p.ingested_patients)


# Days on which patients are banded to follow them for a year.
BACKTEST_CUTOFFS = (dt.date(2024, 10, 6), dt.date(2025, 1, 6), dt.date(2025, 4, 6))


def band_outcome_backtest(spark: SparkSession, folder: str) -> DataFrame:
    """Acute encounters per band in the year after each of three past days."""
    return PM.band_outcomes(spark, folder, run_dir(spark, "band-outcomes"), BACKTEST_CUTOFFS)


def time_to_acute_event(spark: SparkSession, folder: str) -> DataFrame:
    """Survival per band over the year up to the snapshot."""
    return PM.band_survival(spark, folder, BACKTEST_CUTOFFS[-1])


# -- whole jobs ---------------------------------------------------------------
# Each writes under a new run folder in the session's shared checkpoint folder.

# Bundles repeat the same field names in every entry, so they pack to a small part of their size.
PACKED_EXPORT = dataclasses.replace(C.DEFAULT_EXPORT, compression="gzip")


def ehr_ingest_clean(spark: SparkSession, folder: str) -> DataFrame:
    return J.ehr_ingest_clean(spark, folder, run_dir(spark, "ehr-ingest-clean"))


def cohort_build(spark: SparkSession, folder: str) -> DataFrame:
    return J.cohort_build(spark, folder, run_dir(spark, "cohort-build"))


def risk_scoring_run(spark: SparkSession, folder: str) -> DataFrame:
    return J.risk_scoring_run(spark, folder, run_dir(spark, "risk-scoring"))


def holdout_backtest(spark: SparkSession, folder: str) -> DataFrame:
    return J.holdout_backtest(spark, folder, run_dir(spark, "holdout-backtest"))


def drift_check_job(spark: SparkSession, folder: str) -> DataFrame:
    return J.drift_check_job(spark, folder, run_dir(spark, "drift-check"))


def fhir_export_job(spark: SparkSession, folder: str) -> DataFrame:
    return J.fhir_export_job(spark, folder, run_dir(spark, "fhir-export"), export=PACKED_EXPORT)


def reporting_export_job(spark: SparkSession, folder: str) -> DataFrame:
    return J.reporting_export_job(spark, folder, run_dir(spark, "reporting-export"))


def load_reconciliation_job(spark: SparkSession, folder: str) -> DataFrame:
    """Load the extracts, then account for every line and compare with what the load kept."""
    out = run_dir(spark, "load-reconciliation")
    loaded = J.ehr_ingest_clean(spark, folder, f"{out}/loaded")
    return AU.load_reconciliation(spark, folder, f"{out}/audit", loaded)


def fhir_bundle_check_job(spark: SparkSession, folder: str) -> DataFrame:
    """Export all cohort patients, then check the written bundles."""
    out = run_dir(spark, "bundle-check")
    J.fhir_export_job(spark, folder, out, export=PACKED_EXPORT)
    return AU.bundle_check(spark, f"{out}/bundles", f"{out}/check")


def second_site_cohort_job(spark: SparkSession, folder: str) -> DataFrame:
    """Whose cohort membership, cardiovascular status or condition count the second site's problem list changes."""
    return SS.second_site_cohort(spark, folder, os.path.join(folder, "problem_list.parquet"), run_dir(spark, "second-site"))


# -- readings arriving over time ----------------------------------------------

# Arrival cut points of the incremental merge: five batches over the extract's span.
MERGE_CUT_POINTS = (
    dt.datetime(2018, 1, 1),
    dt.datetime(2022, 1, 1),
    dt.datetime(2025, 1, 1),
    dt.datetime(2025, 10, 1),
)


def incremental_observation_merge(spark: SparkSession, folder: str) -> DataFrame:
    p = pipeline(spark, folder)
    return ST.incremental_observation_merge(spark, p.raw("observations"), run_dir(spark, "incremental-merge"), MERGE_CUT_POINTS)
