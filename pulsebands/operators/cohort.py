"""Chronic-disease cohort selection.

All cohort rules see only active, clinical conditions. The code groups come
from the ``cohort_codes`` rule table (a small table the planner broadcasts);
every per-patient flag is computed in one ``groupBy('patient_id')`` pass over
the conditions, combined map-side.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from pulsebands import config as C

GROUPS = ("qualifying", "ckd", "diabetes", "hypertension", "cvd", "acute_mi")


def active_clinical(conditions: DataFrame) -> DataFrame:
    return conditions.filter((F.col("complication_category") == "clinical_active") & (F.col("is_active") == 1))


def code_group_flags(cohort_codes: DataFrame) -> DataFrame:
    """One row per code with a boolean column per code group."""
    return cohort_codes.groupBy(F.col("code").alias("snomed_code")).agg(
        *[F.max(F.col("code_group") == g).alias(f"in_{g}") for g in GROUPS]
    )


def patient_condition_flags(
    conditions: DataFrame, cohort_codes: DataFrame, cfg: C.RiskConfig = C.DEFAULT
) -> DataFrame:
    """Per patient: group membership, recent MI, earliest CVD onset and qualifying-code count.

    The per-code flag table is small; the planner broadcasts it under its size threshold.
    """
    codes = code_group_flags(cohort_codes)
    flagged = active_clinical(conditions).join(codes, "snomed_code", "inner")
    recent_since = F.lit(cfg.recent_mi_since)
    return flagged.groupBy("patient_id").agg(
        *[F.bool_or(F.col(f"in_{g}")).alias(f"has_{g}") for g in GROUPS],
        F.bool_or(F.col("in_acute_mi") & (F.col("onset_date") >= recent_since)).alias("has_recent_mi"),
        F.min(F.when(F.col("in_cvd"), F.col("onset_date"))).alias("cvd_onset_date"),
        F.count_distinct(F.when(F.col("in_qualifying"), F.col("snomed_code"))).alias("qof_condition_count"),
    )


def qualifying_patients(flags: DataFrame) -> DataFrame:
    return flags.filter("has_qualifying").select("patient_id")


def _eligible(flags: DataFrame) -> DataFrame:
    ckd_only = F.col("has_ckd") & ~(F.col("has_diabetes") | F.col("has_hypertension"))
    return flags.filter(F.col("has_qualifying") & ~ckd_only)


def eligible_patients(flags: DataFrame) -> DataFrame:
    """Qualifying patients minus kidney disease without diabetes or hypertension."""
    return _eligible(flags).select("patient_id")


def cvd_status(flags: DataFrame) -> DataFrame:
    status = F.when(F.col("has_recent_mi"), "RECENT").when(F.col("has_cvd"), "ESTABLISHED").otherwise("NONE")
    return _eligible(flags).select("patient_id", status.alias("cvd_status"), "cvd_onset_date")


def condition_burden(flags: DataFrame) -> DataFrame:
    n = F.col("qof_condition_count").cast("int")
    return flags.filter("has_qualifying").select(
        "patient_id", n.alias("qof_condition_count"), (n >= 2).cast("int").alias("multimorbidity_flag")
    )


COHORT_COLUMNS = (
    "patient_id", "age", "sex", "deprivation_decile", "is_pregnant", "qof_condition_count",
    "multimorbidity_flag", "cvd_status", "cvd_onset_date", "cohort_entry_date", "cohort_version",
)


def patient_cohort(patients: DataFrame, flags: DataFrame, cfg: C.RiskConfig = C.DEFAULT) -> DataFrame:
    """Eligible patients present in the cleaned patients, with demographics, burden and CVD status.

    Status and burden are projections of the same per-patient flag row, so
    the conditions are aggregated once for both. Both sides grow with the number
    of patients, so neither is broadcast.
    """
    status = F.when(F.col("has_recent_mi"), "RECENT").when(F.col("has_cvd"), "ESTABLISHED").otherwise("NONE")
    n = F.col("qof_condition_count").cast("int")
    rows = _eligible(flags).select(
        "patient_id", status.alias("cvd_status"), "cvd_onset_date", n.alias("qof_condition_count"),
        (n >= 2).cast("int").alias("multimorbidity_flag"),
    )
    pregnant = F.col("is_pregnant").cast("int") if "is_pregnant" in patients.columns else F.lit(0)
    demo = patients.select("patient_id", "age", "sex", "deprivation_decile", F.coalesce(pregnant, F.lit(0)).alias("is_pregnant"))
    return (
        rows.join(demo.hint("merge"), "patient_id", "inner")
        .withColumns(
            {
                "cohort_entry_date": F.lit(cfg.snapshot_date),
                "cohort_version": F.lit(cfg.cohort_version),
            }
        )
        .select(*COHORT_COLUMNS)
    )


def cohort_counts(cohort: DataFrame) -> DataFrame:
    """Total and per-CVD-status counts, zeros included, in one pass."""
    agg = cohort.agg(
        F.count(F.lit(1)).alias("total"),
        F.count_if(F.col("cvd_status") == "ESTABLISHED").alias("established"),
        F.count_if(F.col("cvd_status") == "RECENT").alias("recent"),
        F.count_if(F.col("cvd_status") == "NONE").alias("none"),
    )
    return agg.selectExpr(
        "stack(4, 'patient_cohort total', total, 'ESTABLISHED', established, 'RECENT', recent, 'NONE', none)"
        " as (check_name, n)"
    ).withColumn("n", F.col("n").cast("bigint"))
