"""Typing and deduplication of the raw extracts.

"First line wins" rules keep, per key, the row with the lowest ``line_no``.
They are written as ``row_number() == 1`` over the key, which Spark plans as a
window group limit: each map task keeps only its first row per key before the
shuffle, so a hot key (a blank SSN shared by many lines) never ships all of
its rows to one task.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from pulsebands.functions import empty_to_null, iso_date, plain_integer, plain_number, pseudonym
from pulsebands.functions.parsing import PLAIN_NUMBER


def first_row(df: DataFrame, keys: list[str | Column], order: str = "line_no") -> DataFrame:
    """Keep the row with the lowest ``order`` value per key."""
    w = Window.partitionBy(*keys).orderBy(F.col(order).asc())
    return df.withColumn("_rn", F.row_number().over(w)).filter(F.col("_rn") == 1).drop("_rn")


def ingest_patients(raw: DataFrame) -> DataFrame:
    """Typed patients; first line per Id, then first line per SSN pseudonym."""
    typed = raw.select(
        F.col("Id").alias("patient_id"),
        pseudonym("SSN").alias("nhs_number_hash"),
        iso_date("BIRTHDATE").alias("birthdate"),
        iso_date("DEATHDATE").alias("deathdate"),
        F.when(F.col("GENDER") == "F", "F").otherwise("M").alias("sex"),
        F.col("RACE").alias("race"),
        F.col("ETHNICITY").alias("ethnicity"),
        plain_number("INCOME").alias("income"),
        F.col("CITY").alias("city"),
        F.col("STATE").alias("state"),
        F.col("line_no"),
    )
    by_id = first_row(typed, ["patient_id"])
    return first_row(by_id, ["nhs_number_hash"])


def ingest_encounters(raw: DataFrame) -> DataFrame:
    """Typed encounters, first line per encounter id."""
    typed = raw.select(
        F.col("Id").alias("encounter_id"),
        F.col("PATIENT").alias("patient_id"),
        iso_date("START").alias("encounter_date"),
        iso_date("STOP").alias("encounter_end"),
        F.col("ENCOUNTERCLASS").alias("encounter_class"),
        empty_to_null("REASONCODE").alias("reason_code"),
        empty_to_null("REASONDESCRIPTION").alias("reason_description"),
        F.col("extracted_at"),
        F.col("line_no"),
    )
    return first_row(typed, ["encounter_id"]).drop("line_no")


OBSERVATION_KEY = ("patient_id", "encounter_id", "loinc_code", "observation_date")


# The days of each patient are dealt to this many tasks, so that a patient with very many readings does not fill one.
# Each further slice repeats the patients once more.
DAY_SLICES = 4


def reading_fields(raw: DataFrame) -> DataFrame:
    """Reading lines with typed keys and the value as delivered."""
    return raw.select(
        F.col("line_no").alias("observation_id"),
        F.col("PATIENT").alias("patient_id"),
        empty_to_null("ENCOUNTER").alias("encounter_id"),
        iso_date("DATE").alias("observation_date"),
        F.col("CATEGORY").alias("category"),
        F.col("CODE").alias("loinc_code"),
        F.col("DESCRIPTION").alias("description"),
        F.col("VALUE").alias("value"),
        F.col("UNITS").alias("units"),
        F.col("extracted_at"),
    )


def type_values(lines: DataFrame, *kept: str) -> DataFrame:
    """Add the number or text of each value, and keep the columns ``kept`` besides those of a reading."""
    value = F.trim(F.col("value"))
    is_number = value.rlike(PLAIN_NUMBER)
    return lines.select(
        "observation_id", "patient_id", "encounter_id", "observation_date", "category", "loinc_code", "description", "value",
        F.when(is_number, value.try_cast("double")).alias("value_numeric"),
        F.when(~is_number, value).alias("value_categorical"),
        "units",
        F.when(is_number, "numeric").otherwise("text").alias("observation_type"),
        "extracted_at",
        *kept,
    )


def type_observations(raw: DataFrame) -> DataFrame:
    """Typed reading lines, before deduplication."""
    return type_values(reading_fields(raw))


def dedup_observations(typed: DataFrame, *partitioned_by: str) -> DataFrame:
    """First line per (patient, encounter, code, date); rows with a NULL key part all stay.

    A row with a NULL key part gets its own id as an extra key column, so it is
    alone in its group and is kept, and such rows spread over the shuffle
    instead of meeting in the partition of the NULL hash. Lines already partitioned by columns that
    follow from the key, ``partitioned_by``, are not shuffled again.
    """
    any_null = F.lit(False)
    for k in OBSERVATION_KEY:
        any_null = any_null | F.col(k).isNull()
    keyed = typed.withColumn("_solo", F.when(any_null, F.col("observation_id")))
    return first_row(keyed, [*OBSERVATION_KEY, "_solo", *partitioned_by], order="observation_id").drop("_solo")


def ingest_observations(raw: DataFrame) -> DataFrame:
    return dedup_observations(type_observations(raw))


def ingest_observations_by_patient(raw: DataFrame) -> DataFrame:
    """The same readings with the column ``day_slice``, partitioned by patient and slice.

    Readings are by far the largest table. Dealt out like this once, they need
    no second shuffle to meet their patients.
    """
    day_slice = F.pmod(F.xxhash64("observation_date"), F.lit(DAY_SLICES)).cast("int")
    lines = reading_fields(raw).withColumn("day_slice", day_slice)
    return type_values(dedup_observations(lines.repartition("patient_id", "day_slice"), "day_slice"), "day_slice")


def ingest_conditions(raw: DataFrame) -> DataFrame:
    """Typed conditions, first episode per (patient, code) even if resolved.

    They are partitioned by patient alone, so they need no second shuffle to meet their patients.
    """
    typed = raw.select(
        F.col("line_no").alias("condition_id"),
        F.col("PATIENT").alias("patient_id"),
        empty_to_null("ENCOUNTER").alias("encounter_id"),
        F.col("CODE").alias("snomed_code"),
        F.col("DESCRIPTION").alias("snomed_description"),
        F.col("DESCRIPTION").alias("condition_name"),
        iso_date("START").alias("onset_date"),
        iso_date("START").alias("recorded_date"),
        iso_date("STOP").alias("resolution_date"),
    )
    return first_row(typed.repartition("patient_id"), ["patient_id", "snomed_code"], order="condition_id")


def ingest_medications(raw: DataFrame) -> DataFrame:
    """Typed medication lines; no key, so exact copies all stay."""
    return raw.select(
        empty_to_null("PATIENT").alias("patient_id"),
        empty_to_null("ENCOUNTER").alias("encounter_id"),
        empty_to_null("CODE").alias("medication_code"),
        F.lit("RxNorm").alias("medication_system"),
        empty_to_null("DESCRIPTION").alias("medication_description"),
        iso_date("START").alias("start_date"),
        iso_date("STOP").alias("stop_date"),
        empty_to_null("REASONCODE").alias("reason_code"),
        empty_to_null("REASONDESCRIPTION").alias("reason_description"),
        plain_integer("DISPENSES").alias("dispenses"),
        plain_number("TOTALCOST").alias("total_cost"),
    )


def terminology_merge(code_map: DataFrame) -> DataFrame:
    """One row per code; the 'base' row wins over the 'extension' row."""
    precedence = F.when(F.col("source") == "base", 0).otherwise(1)
    ranked = code_map.withColumn("_prec", precedence)
    w = Window.partitionBy("snomed_code").orderBy("_prec")
    return (
        ranked.withColumn("_rn", F.row_number().over(w))
        .filter("_rn = 1")
        .select("snomed_code", "icd10_code", "icd10_desc", "snomed_desc_corrected", "category", "source")
    )


def table_row_counts(tables: dict[str, DataFrame]) -> DataFrame:
    """Row count per named table, duplicates included."""
    parts = [df.agg(F.count(F.lit(1)).alias("n")).select(F.lit(name).alias("tbl"), "n") for name, df in tables.items()]
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


__all__ = [
    "dedup_observations",
    "first_row",
    "ingest_conditions",
    "ingest_encounters",
    "ingest_medications",
    "ingest_observations",
    "ingest_observations_by_patient",
    "ingest_patients",
    "table_row_counts",
    "terminology_merge",
    "type_observations",
]
