"""A patient's records in order of time: episodes of care, what was known before an event, and readings on and off a drug.

All steps first reduce the rows to one per patient and day. So the sort by
patient meets at most as many rows as a patient has days, however many
encounters or readings one patient holds.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from pulsebands import config as C


def care_episodes(encounters: DataFrame, cfg: C.RiskConfig = C.DEFAULT) -> DataFrame:
    """Overlapping encounters of a patient merged into episodes.

    An encounter covers its days from start to end, both included; without an
    end, or with one before the start, its first day. Encounters that share a
    day are one episode, also through others. ``days_since_previous`` is NULL
    for a patient's first episode.
    """
    last_day = F.greatest("encounter_date", F.coalesce("encounter_end", "encounter_date"))
    acute = F.coalesce(F.col("encounter_class").isin(*cfg.acute_classes), F.lit(False)).cast("int")
    days = (
        encounters.filter(F.col("encounter_date").isNotNull())
        .groupBy("patient_id", "encounter_date")
        .agg(F.max(last_day).alias("last_day"), F.count(F.lit(1)).alias("n"), F.max(acute).alias("acute"))
    )
    in_order = Window.partitionBy("patient_id").orderBy("encounter_date")
    covered = F.max("last_day").over(in_order.rowsBetween(Window.unboundedPreceding, -1))
    opens = F.coalesce(F.col("encounter_date") > covered, F.lit(True)).cast("int")
    episodes = (
        days.withColumn("_opens", opens)
        .withColumn("_episode", F.sum("_opens").over(in_order))
        .groupBy("patient_id", "_episode")
        .agg(
            F.min("encounter_date").alias("episode_start"),
            F.max("last_day").alias("episode_end"),
            F.sum("n").alias("encounter_count"),
            F.max("acute").alias("is_acute"),
        )
    )
    before = F.lag("episode_end").over(Window.partitionBy("patient_id").orderBy("_episode"))
    return episodes.withColumn("days_since_previous", F.datediff("episode_start", before)).drop("_episode")


def last_reading_before_event(encounters: DataFrame, observations: DataFrame, cfg: C.RiskConfig = C.DEFAULT) -> DataFrame:
    """Each acute encounter with the patient's latest earlier reading of every scored marker.

    Event days and reading days are sorted together once per patient and
    marker, and each event day takes the last reading before it: no join on a range
    of dates. Readings of the event's own day don't count.
    """
    events = encounters.filter(F.col("encounter_class").isin(*cfg.acute_classes) & F.col("encounter_date").isNotNull())
    events = events.select("encounter_id", "patient_id", "encounter_date")
    markers = F.explode(F.array(*[F.lit(code) for code in C.SCORED_MARKERS])).alias("loinc_code")
    event_days = events.select("patient_id", F.col("encounter_date").alias("day")).distinct().select("patient_id", "day", markers)
    usable = F.col("value_numeric").isNotNull() & (F.col("value_excluded") == 0) & F.col("observation_date").isNotNull()
    latest = F.max(F.struct("observation_id", "value_numeric"))
    reading_days = (
        observations.filter(usable & F.col("loinc_code").isin(*C.SCORED_MARKERS))
        .groupBy("patient_id", "loinc_code", F.col("observation_date").alias("day"))
        .agg(latest.alias("latest"))
        .withColumn("reading", F.struct(F.col("day").alias("observation_date"), "latest.*"))
    )
    both = reading_days.select("patient_id", "loinc_code", "day", "reading", F.lit(False).alias("is_event")).unionByName(
        event_days.withColumn("is_event", F.lit(True)), allowMissingColumns=True
    )
    # An event comes before the readings of its day.
    earlier = Window.partitionBy("patient_id", "loinc_code").orderBy("day", F.col("is_event").desc())
    known = both.withColumn("reading", F.last("reading", ignorenulls=True).over(earlier)).filter("is_event")
    known = known.select("patient_id", F.col("day").alias("encounter_date"), "loinc_code", "reading")
    return events.join(known, ["patient_id", "encounter_date"]).select(
        "encounter_id",
        "loinc_code",
        "patient_id",
        "encounter_date",
        "reading.observation_id",
        "reading.observation_date",
        "reading.value_numeric",
        F.datediff("encounter_date", "reading.observation_date").alias("days_before"),
    )


def readings_under_medication(medications: DataFrame, observations: DataFrame, patients: DataFrame) -> DataFrame:
    """Marker readings taken on a drug and the same patients' other readings, per drug and marker.

    Patients are on a drug from the start to the stop of a prescription, both
    included, and without end if it has no stop. Only patients who ever got the drug count for it. Each day of
    readings meets each drug of its patient once, so copied and overlapping
    prescriptions count no reading twice. Both inputs may hold patients not in ``patients``; they are left out.
    """
    periods = (
        medications.filter(F.col("medication_code").isNotNull() & F.col("start_date").isNotNull())
        .groupBy("patient_id", "medication_code", "start_date")
        .agg(F.max(F.coalesce("stop_date", F.lit("9999-12-31").cast("date"))).alias("stop_date"))
        .groupBy("patient_id", "medication_code")
        .agg(F.collect_list(F.struct("start_date", "stop_date")).alias("periods"))
        .join(patients.select("patient_id"), "patient_id", "left_semi")
    )
    usable = F.col("value_numeric").isNotNull() & (F.col("value_excluded") == 0) & F.col("observation_date").isNotNull()
    days = (
        observations.filter(usable & F.col("loinc_code").isin(*C.SCORED_MARKERS))
        .groupBy("patient_id", "loinc_code", "observation_date")
        .agg(F.count(F.lit(1)).alias("n"), F.sum("value_numeric").alias("total"))
    )
    on = F.exists("periods", lambda p: F.col("observation_date").between(p["start_date"], p["stop_date"]))
    sides = {"on": F.col("_on"), "off": ~F.col("_on")}
    sums = [F.sum(F.when(side, F.col(c))).alias(f"{c}_{name}") for name, side in sides.items() for c in ("n", "total")]
    per_patient = days.join(periods, "patient_id").withColumn("_on", on).groupBy("patient_id", "medication_code", "loinc_code").agg(*sums)
    totals = per_patient.groupBy("medication_code", "loinc_code").agg(
        F.count(F.lit(1)).alias("patient_count"), *[F.sum(f"{c}_{name}").alias(f"{c}_{name}") for name in sides for c in ("n", "total")]
    )
    results = [(F.coalesce(f"n_{s}", F.lit(0)).alias(f"n_{s}"), (F.col(f"total_{s}") / F.col(f"n_{s}")).alias(f"mean_{s}")) for s in sides]
    return totals.select("medication_code", "loinc_code", "patient_count", *[column for pair in results for column in pair])
