"""What became of every raw line of a load: kept, or dropped and by which rule.

Each line gets the first outcome that applies. "First line wins" rules are
decided by a minimum per key, which leaves every task as one row per key, and a join
on the line's own number; so a key that many lines share, such as a blank
social security number, does not bring them into one task. Keys are compared
by digest: the ids in them would be most of what is shuffled.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from pulsebands import config as C
from pulsebands.functions import empty_to_null, iso_date, plain_number, pseudonym
from pulsebands.operators.ingest import OBSERVATION_KEY

KEPT = "kept"
# The lines of a load get this column, a number of their own.
LINE = "_line"


def _with_repeats(lines: DataFrame, keys: dict[str, Column], name: str, among: Column | None = None) -> DataFrame:
    """Add the flag ``name``: another line with these keys comes first in the file, of those in ``among``."""
    taking_part = lines if among is None else lines.filter(among)
    digest = F.unhex(F.md5(F.to_json(F.struct(*[key.alias(k) for k, key in keys.items()]))))
    first = taking_part.groupBy(digest.alias("_key")).agg(F.min(F.struct("line_no", LINE))[LINE].alias(LINE))
    marked = lines.join(first.select(LINE, F.lit(True).alias("_first")), LINE, "left")
    repeated = F.col("_first").isNull()
    return marked.withColumn(name, repeated if among is None else repeated & among).drop("_first")


def _with_orphans(lines: DataFrame, patients: DataFrame) -> DataFrame:
    known = patients.select(F.col("patient_id").alias("PATIENT"), F.lit(True).alias("_known"))
    return lines.join(known.hint("merge"), "PATIENT", "left").withColumn("orphan", F.col("_known").isNull()).drop("_known")


def _outcomes(lines: DataFrame, patient: str, *rules: str) -> DataFrame:
    outcome = F.coalesce(*[F.when(F.col(rule), rule) for rule in rules], F.lit(KEPT))
    return lines.select(LINE, F.col(patient).alias("patient_id"), outcome.alias("outcome"))


def patient_outcomes(lines: DataFrame) -> DataFrame:
    slim = lines.select(LINE, "line_no", "Id", pseudonym("SSN").alias("_pseudonym"))
    marked = _with_repeats(slim, {"id": F.col("Id")}, "repeated_id")
    marked = _with_repeats(marked, {"ssn": F.col("_pseudonym")}, "repeated_pseudonym", ~F.col("repeated_id"))
    return _outcomes(marked, "Id", "repeated_id", "repeated_pseudonym")


def encounter_outcomes(lines: DataFrame, patients: DataFrame) -> DataFrame:
    marked = _with_repeats(lines.select(LINE, "line_no", "Id", "PATIENT"), {"id": F.col("Id")}, "repeated_id")
    return _outcomes(_with_orphans(marked, patients), "PATIENT", "repeated_id", "orphan")


def observation_outcomes(lines: DataFrame, patients: DataFrame) -> DataFrame:
    fields = (F.col("PATIENT"), empty_to_null("ENCOUNTER"), F.col("CODE"), iso_date("DATE"))
    keys = {f"_{name}": field for name, field in zip(OBSERVATION_KEY, fields)}
    negative = F.coalesce((F.col("CODE") == C.LDL) & (plain_number("VALUE") < 0), F.lit(False))
    slim = lines.select(LINE, "line_no", "PATIENT", negative.alias("negative_ldl"), *[key.alias(k) for k, key in keys.items()])
    # A line that lacks a part of the key repeats no other.
    complete = F.lit(True)
    for key in keys:
        complete &= F.col(key).isNotNull()
    marked = _with_repeats(slim, {k: F.col(k) for k in keys}, "repeated_reading", complete)
    return _outcomes(_with_orphans(marked, patients), "PATIENT", "repeated_reading", "orphan", "negative_ldl")


def condition_outcomes(lines: DataFrame, patients: DataFrame) -> DataFrame:
    slim = lines.select(LINE, "line_no", "PATIENT", "CODE")
    marked = _with_repeats(slim, {"patient": F.col("PATIENT"), "code": F.col("CODE")}, "repeated_episode")
    return _outcomes(_with_orphans(marked, patients), "PATIENT", "repeated_episode", "orphan")


def medication_outcomes(lines: DataFrame, patients: DataFrame) -> DataFrame:
    inverted = F.coalesce(iso_date("STOP") < iso_date("START"), F.lit(False))
    slim = lines.select(LINE, "PATIENT", inverted.alias("inverted_interval"))
    return _outcomes(_with_orphans(slim, patients), "PATIENT", "orphan", "inverted_interval")


def outcome_counts(outcomes: DataFrame) -> DataFrame:
    """Lines and distinct patient ids per table and outcome, from rows of tbl, outcome and patient_id."""
    per_patient = outcomes.groupBy("tbl", "outcome", "patient_id").agg(F.count(F.lit(1)).alias("n"))
    return per_patient.groupBy("tbl", "outcome").agg(F.sum("n").alias("n"), F.count("patient_id").alias("patient_count"))
