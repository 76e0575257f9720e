"""Cleaning and data-quality rules over the ingested tables.

Rules run in a fixed order: orphan removal, inverted intervals, pre-birth
date repair, blank clean-up, activity flags, encounter status and class,
terminology enrichment, reading status, age and income decile, first reading
date, plausibility, condition category.
"""

from __future__ import annotations

import datetime as dt
import functools
import itertools

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from pulsebands import config as C
from pulsebands.functions import blank_to_null
from pulsebands.operators import ingest as I

# Lower-cased encounter class -> coarse class code; anything else is AMB.
FHIR_CLASS_CODES = {
    "emergency": "EMER",
    "urgentcare": "EMER",
    "inpatient": "IMP",
    "snf": "IMP",
    "virtual": "VR",
    "home": "HH",
    "hospice": "HH",
}

# Upper bounds of the fixed income bands (exclusive) -> deprivation decile 1-9;
# an income at or above the last bound is decile 10.
INCOME_BANDS = (15000, 20000, 25000, 30000, 40000, 50000, 60000, 75000, 100000)

# Description endings that mark a condition row as administrative.
ADMIN_SUFFIXES = ("(person)", "(procedure)", "(observable entity)")

SNOMED_SYSTEM = "http://snomed.info/sct"
LOINC_SYSTEM = "http://loinc.org"


def _literal_map(mapping: dict[str, str]) -> Column:
    return F.create_map(*itertools.chain.from_iterable((F.lit(k), F.lit(v)) for k, v in mapping.items()))


def drop_orphans(fact: DataFrame, patients: DataFrame) -> DataFrame:
    """Fact rows whose patient is among the deduplicated patients (exact text).

    Patients grow with the input and their ids take far more memory than the planner
    estimates from the files, so they are never broadcast.
    """
    return fact.join(patients.select("patient_id").hint("merge"), "patient_id", "left_semi")


def orphan_counts(facts: dict[str, DataFrame], patients: DataFrame) -> DataFrame:
    """Kept and dropped row counts per fact table.

    Each table is first counted per patient (combined map-side, so a patient
    with a tenth of all rows sends one partial count per task), and only the
    per-patient counts meet the patient list.
    """
    known = patients.select("patient_id", F.lit(True).alias("_known"))
    parts = []
    for name, df in facts.items():
        per_patient = df.groupBy("patient_id").agg(F.count(F.lit(1)).alias("_n"))
        joined = per_patient.join(known, "patient_id", "left")
        parts.append(
            joined.agg(
                F.coalesce(F.sum(F.when(F.col("_known"), F.col("_n"))), F.lit(0)).cast("bigint").alias("kept"),
                F.coalesce(F.sum(F.when(F.col("_known").isNull(), F.col("_n"))), F.lit(0)).cast("bigint").alias("dropped"),
            ).select(F.lit(name).alias("tbl"), "kept", "dropped")
        )
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


def drop_inverted_intervals(medications: DataFrame) -> DataFrame:
    """Remove medication rows that stop before they start; NULL dates stay."""
    inverted = F.coalesce(F.col("stop_date") < F.col("start_date"), F.lit(False))
    return medications.filter(~inverted)


def repair_prebirth_dates(observations: DataFrame, patients: DataFrame) -> DataFrame:
    """Move a reading dated exactly one day before birth to the birth date.

    The join is on patient and day, so the readings of a patient who has very
    many of them stay spread over the tasks.
    """
    births = patients.filter(F.col("birthdate").isNotNull()).select(
        "patient_id", F.date_sub("birthdate", 1).alias("observation_date"), F.col("birthdate").alias("_birth")
    )
    joined = observations.join(births.hint("merge"), ["patient_id", "observation_date"], "left")
    return joined.withColumn("observation_date", F.coalesce("_birth", "observation_date")).drop("_birth")


def blank_columns_to_null(df: DataFrame, columns: list[str]) -> DataFrame:
    """Space-only text becomes NULL in the given columns; other text is kept untrimmed."""
    return df.withColumns({c: blank_to_null(c) for c in columns})


def active_flag(end_col: str) -> Column:
    """1 while the end date is NULL, else 0; the snapshot date plays no part."""
    return F.col(end_col).isNull().cast("int")


def encounter_status_class(encounters: DataFrame) -> DataFrame:
    status = F.when(F.col("encounter_end").isNotNull(), "finished").otherwise("in-progress")
    klass = F.coalesce(F.try_element_at(_literal_map(FHIR_CLASS_CODES), F.lower(F.col("encounter_class"))), F.lit("AMB"))
    return encounters.withColumns({"fhir_status": status, "fhir_class": klass})


def terminology_enrich(conditions: DataFrame, code_map: DataFrame) -> DataFrame:
    """Attach diagnosis code, its description and a corrected display name.

    The merged map is a rule table; the planner broadcasts it while its size
    estimate is under the broadcast threshold and shuffles it otherwise.
    """
    m = code_map.select(
        "snomed_code",
        F.col("icd10_code"),
        F.col("icd10_desc"),
        F.col("snomed_desc_corrected").alias("_corrected"),
    )
    joined = conditions.join(m, "snomed_code", "left")
    return joined.withColumns(
        {
            "snomed_description_corrected": F.coalesce(F.col("_corrected"), F.col("snomed_description")),
            "snomed_system": F.lit(SNOMED_SYSTEM),
            "snomed_edition": F.lit("US"),
        }
    ).drop("_corrected")


def observation_status(observations: DataFrame) -> DataFrame:
    usable = F.col("value_numeric").isNotNull() | F.coalesce(F.trim(F.col("value_categorical")) != "", F.lit(False))
    return observations.withColumn("observation_status", F.when(usable, "final").otherwise("unknown"))


def patient_age(snapshot: dt.date) -> Column:
    """Whole years from birth to the snapshot (days / 365.25, truncated)."""
    days = F.datediff(F.lit(snapshot), F.col("birthdate"))
    return (days / F.lit(365.25)).cast("int")


def deprivation_decile() -> Column:
    income = F.col("income")
    expr = None
    for decile, bound in enumerate(INCOME_BANDS, start=1):
        expr = F.when(income < bound, decile) if expr is None else expr.when(income < bound, decile)
    return expr.when(income.isNotNull(), 10)


def patient_age_decile(patients: DataFrame, cfg: C.RiskConfig = C.DEFAULT) -> DataFrame:
    return patients.withColumns({"age": patient_age(cfg.snapshot_date), "deprivation_decile": deprivation_decile()})


def first_observation_dates(observations: DataFrame) -> DataFrame:
    """Earliest reading date per patient, any code or value (pre-aggregated map-side)."""
    return observations.groupBy("patient_id").agg(F.min("observation_date").alias("observation_window_start"))


def first_reading_dates(typed: DataFrame, patients: DataFrame) -> DataFrame:
    """The same from typed readings before deduplication and date repair.

    Neither step changes a patient's earliest date, but for one that lies on
    the day before birth: that one is repaired here.
    """
    return repair_prebirth_dates(
        typed.groupBy("patient_id").agg(F.min("observation_date").alias("observation_date")), patients
    ).withColumnRenamed("observation_date", "observation_window_start")


def first_observation_date(patients: DataFrame, first_dates: DataFrame) -> DataFrame:
    return patients.join(first_dates.select("patient_id", "observation_window_start"), "patient_id", "left")


def plausibility_rules(observations: DataFrame) -> DataFrame:
    """Delete negative LDL; flag LDL in [0, 20), HbA1c < 2 and SBP < 50 as excluded."""
    code, v = F.col("loinc_code"), F.col("value_numeric")
    negative_ldl = F.coalesce((code == C.LDL) & (v < 0), F.lit(False))
    excluded = (
        ((code == C.LDL) & (v >= 0) & (v < 20))
        | ((code == C.HBA1C) & (v < 2.0))
        | ((code == C.SBP) & (v < 50))
    )
    return observations.filter(~negative_ldl).withColumn("value_excluded", F.coalesce(excluded, F.lit(False)).cast("int"))


def condition_category(conditions: DataFrame) -> DataFrame:
    """Administrative rows, misfiled diagnosis codes, or clinical; backfill dotted diagnosis codes."""
    desc = F.lower(F.col("snomed_description"))
    admin = F.lit(False)
    for suffix in ADMIN_SUFFIXES:
        admin = admin | desc.endswith(suffix)
    code = F.col("snomed_code")
    category = (
        F.when(F.coalesce(admin, F.lit(False)), "excluded_admin")
        .when(F.coalesce(code.rlike("^[A-Z][0-9]{2}"), F.lit(False)), "excluded_field_error")
        .otherwise("clinical_active")
    )
    backfill = F.when(F.col("icd10_code").isNull() & code.rlike("^[A-Z][0-9]{2}[.]"), code).otherwise(F.col("icd10_code"))
    return conditions.withColumns({"complication_category": category, "icd10_code": backfill})


# Column order of the five cleaned tables.
PATIENT_COLUMNS = (
    "patient_id", "nhs_number_hash", "birthdate", "deathdate", "age", "sex", "race", "ethnicity",
    "deprivation_decile", "income", "observation_window_start", "is_synthetic", "city", "state",
)
CONDITION_COLUMNS = (
    "condition_id", "patient_id", "snomed_code", "snomed_description", "snomed_description_corrected",
    "snomed_system", "snomed_edition", "icd10_code", "icd10_desc", "condition_name", "complication_category",
    "is_active", "verification_status", "onset_date", "resolution_date", "encounter_id", "recorded_date",
)
ENCOUNTER_COLUMNS = (
    "encounter_id", "patient_id", "encounter_date", "encounter_end", "encounter_class", "fhir_status",
    "fhir_class", "reason_code", "reason_description",
)
OBSERVATION_COLUMNS = (
    "observation_id", "patient_id", "encounter_id", "observation_date", "category", "loinc_code",
    "loinc_system", "description", "value", "value_numeric", "value_categorical", "units",
    "observation_type", "observation_status", "value_excluded",
)
MEDICATION_COLUMNS = (
    "patient_id", "encounter_id", "medication_code", "medication_system", "medication_description",
    "start_date", "stop_date", "is_active", "reason_code", "reason_description", "dispenses", "total_cost",
)


def clean_encounters(encounters: DataFrame, patients: DataFrame | None) -> DataFrame:
    """Cleaned encounters; without ``patients``, orphans stay for a later join to remove."""
    kept = encounters if patients is None else drop_orphans(encounters, patients)
    kept = blank_columns_to_null(kept, ["encounter_class", "reason_code", "reason_description"])
    return encounter_status_class(kept).select(*ENCOUNTER_COLUMNS)


def clean_medications(medications: DataFrame, patients: DataFrame | None) -> DataFrame:
    """Cleaned medications; without ``patients``, orphans stay for a later join to remove."""
    kept = drop_inverted_intervals(medications if patients is None else drop_orphans(medications, patients))
    kept = blank_columns_to_null(kept, ["reason_code", "reason_description"])
    return kept.withColumn("is_active", active_flag("stop_date")).select(*MEDICATION_COLUMNS)


def enriched_conditions(conditions: DataFrame, patients: DataFrame, code_map: DataFrame) -> DataFrame:
    """Conditions without orphans, with activity flag and terminology, before categorisation."""
    kept = drop_orphans(conditions, patients).withColumn("is_active", active_flag("resolution_date"))
    return terminology_enrich(kept, code_map).withColumn("verification_status", F.lit("confirmed"))


def clean_conditions(enriched: DataFrame) -> DataFrame:
    return condition_category(enriched).select(*CONDITION_COLUMNS)


def redated_observations(observations: DataFrame, patients: DataFrame) -> DataFrame:
    """Readings with pre-birth dates repaired and blanks nulled; orphans stay for a later join to remove."""
    return blank_columns_to_null(repair_prebirth_dates(observations, patients), ["units", "category"])


def repaired_observations(observations: DataFrame, patients: DataFrame) -> DataFrame:
    """The same without orphans."""
    return drop_orphans(redated_observations(observations, patients), patients)


def repaired_by_patient(observations: DataFrame, patients: DataFrame) -> DataFrame:
    """The same from readings partitioned by patient and ``day_slice``: both rules in one join, which moves only the patients."""
    slices = F.explode(F.sequence(F.lit(0), F.lit(I.DAY_SLICES - 1))).alias("day_slice")
    people = patients.select("patient_id", F.col("birthdate").alias("_birth"), slices)
    joined = observations.join(people.hint("merge"), ["patient_id", "day_slice"])
    day = F.when(F.col("observation_date") == F.date_sub("_birth", 1), F.col("_birth")).otherwise(F.col("observation_date"))
    return blank_columns_to_null(joined.withColumn("observation_date", day).drop("_birth", "day_slice"), ["units", "category"])


def clean_observations(repaired: DataFrame) -> DataFrame:
    out = plausibility_rules(observation_status(repaired)).withColumn("loinc_system", F.lit(LOINC_SYSTEM))
    return out.select(*OBSERVATION_COLUMNS)


def patient_demographics(patients: DataFrame, cfg: C.RiskConfig = C.DEFAULT) -> DataFrame:
    """Deduplicated patients with age and income decile: every cleaned patient column but the first reading date.

    Cohort selection and export need only these, so they do not wait on the
    readings.
    """
    return patient_age_decile(patients, cfg).withColumn("is_synthetic", F.lit(1))


def clean_patients(demographics: DataFrame, first_dates: DataFrame) -> DataFrame:
    return first_observation_date(demographics, first_dates).select(*PATIENT_COLUMNS)


def _stack(df: DataFrame, names: list[str]) -> DataFrame:
    """One (check_name, result) row per aggregate column of a one-row frame."""
    body = ", ".join(f"'{n}', `{n}`" for n in names)
    return df.selectExpr(f"stack({len(names)}, {body}) as (check_name, result)")


def _count_if(cond: Column) -> Column:
    return F.count_if(F.coalesce(cond, F.lit(False)))


def _fact_checks(fact: DataFrame, ids: DataFrame, orphans: str, checks: dict[str, Column], known: DataFrame | None) -> DataFrame:
    """One row with the rows of ``fact`` that meet each condition, and those whose patient is not in ``ids``.

    Rows are counted per patient before any join, so a patient with a large part of all rows stays spread over the tasks.
    """
    per_patient = fact.groupBy("patient_id").agg(
        F.count(F.lit(1)).alias("_n"), *[_count_if(cond).alias(name) for name, cond in checks.items()]
    )
    if known is not None:
        per_patient = per_patient.join(known.select("patient_id").hint("merge"), "patient_id", "left_semi")
    joined = per_patient.join(ids.select("patient_id", F.lit(True).alias("_known")).hint("merge"), "patient_id", "left")
    counts = {orphans: F.when(F.col("_known").isNull(), F.col("_n"))} | {name: F.col(name) for name in checks}
    return joined.agg(*[F.coalesce(F.sum(n), F.lit(0)).cast("bigint").alias(name) for name, n in counts.items()])


def quality_report(
    patients: DataFrame,
    conditions: DataFrame,
    encounters: DataFrame,
    observations: DataFrame,
    medications: DataFrame,
    known: DataFrame | None = None,
) -> DataFrame:
    """Data-quality counts over the cleaned tables: one pass per table.

    With ``known``, the fact tables may still hold orphans: rows of
    patients not in ``known`` are left out here, after counting them per patient.
    """
    pat = patients.agg(
        _count_if(F.col("birthdate").isNull()).cast("bigint").alias("patients_missing_birthdate"),
        _count_if(F.col("deprivation_decile").isNull()).cast("bigint").alias("patients_missing_decile"),
    )
    condition_checks = {
        "conditions_null_is_active": F.col("is_active").isNull(),
        "conditions_with_icd10": F.col("icd10_code").isNotNull(),
        "conditions_without_icd10": F.col("icd10_code").isNull(),
        "conditions_clinical_active": F.col("complication_category") == "clinical_active",
        "conditions_excluded_admin": F.col("complication_category") == "excluded_admin",
        "conditions_excluded_field_error": F.col("complication_category") == "excluded_field_error",
        "conditions_trailing_double_space": F.col("snomed_description").endswith("  "),
        "conditions_display_corrected": F.col("snomed_description_corrected") != F.col("snomed_description"),
        "conditions_active": F.col("is_active") == 1,
        "conditions_resolved": F.col("is_active") == 0,
        "conditions_null_category": F.col("complication_category").isNull(),
    }
    excluded = F.col("value_excluded") == 1
    observation_checks = {
        "observations_null_value_excluded": F.col("value_excluded").isNull(),
        "observations_status_unknown": F.col("observation_status") == "unknown",
        "observations_negative_ldl": (F.col("loinc_code") == C.LDL) & (F.col("value_numeric") < 0),
        "observations_excluded_ldl": (F.col("loinc_code") == C.LDL) & excluded,
        "observations_excluded_hba1c": (F.col("loinc_code") == C.HBA1C) & excluded,
        "observations_excluded_sbp": (F.col("loinc_code") == C.SBP) & excluded,
        "observations_excluded_total": excluded,
    }
    medication_checks = {
        "medications_stop_before_start": F.col("stop_date") < F.col("start_date"),
        "medications_null_is_active": F.col("is_active").isNull(),
    }
    parts = [
        pat,
        _fact_checks(conditions, patients, "conditions_orphans", condition_checks, known),
        _fact_checks(encounters, patients, "encounters_orphans", {"encounters_in_progress": F.col("fhir_status") == "in-progress"}, known),
        _fact_checks(observations, patients, "observations_orphans", observation_checks, known),
        _fact_checks(medications, patients, "medications_orphans", medication_checks, known).drop("medications_orphans"),
    ]
    return functools.reduce(DataFrame.unionByName, [_stack(part, part.columns) for part in parts])
