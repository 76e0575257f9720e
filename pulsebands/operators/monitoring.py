"""Reports on a run's inputs and on what changed between runs."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from pulsebands import config as C
from pulsebands.functions.parsing import iso_date
from pulsebands.operators.ingest import terminology_merge
from pulsebands.session import materialize

# A line that arrives this many days after its event changes months already reported.
LATE_DAYS = 20


def utc_day(timestamp: str) -> Column:
    """The UTC date of a timestamp, whatever the session's time zone."""
    return F.date_add(F.lit("1970-01-01").cast("date"), F.floor(F.unix_seconds(timestamp) / 86_400).cast("int"))


def late_arrival_profile(extracts: dict[str, tuple[DataFrame, str]]) -> DataFrame:
    """Lines per extract, month and delay between event and arrival; ``extracts``: raw lines and event date field by name."""
    parts = None
    for name, (lines, field) in extracts.items():
        event = iso_date(field)
        delay = F.datediff(utc_day("extracted_at"), event)
        band = F.when(delay <= 0, "same day").when(delay < LATE_DAYS, "days").when(delay >= LATE_DAYS, "late").otherwise("undated")
        rows = lines.select(F.lit(name).alias("tbl"), F.date_format(event, "yyyy-MM").alias("month"), band.alias("delay_band"))
        rows = rows.groupBy("tbl", "month", "delay_band").agg(F.count(F.lit(1)).alias("n"))
        parts = rows if parts is None else parts.unionByName(rows)
    return parts.withColumn("share", F.col("n") / F.sum("n").over(Window.partitionBy("tbl", "month")))


def _active_clinical(conditions: dict[str, DataFrame], code_map: DataFrame) -> DataFrame:
    """Active clinical conditions of each extract with category and source of their code's mapping."""
    merged = terminology_merge(code_map).select("snomed_code", "category", "source", F.lit(True).alias("mapped"))
    parts = None
    for name, df in conditions.items():
        rows = df.filter((F.col("complication_category") == "clinical_active") & (F.col("is_active") == 1)).select(
            F.lit(name).alias("extract_name"), "patient_id", "snomed_code", "snomed_description"
        )
        parts = rows if parts is None else parts.unionByName(rows)
    return parts.join(merged, "snomed_code", "left")


def terminology_coverage(conditions: dict[str, DataFrame], code_map: DataFrame) -> DataFrame:
    """How many conditions have a code with a diagnosis mapping; ``conditions``: cleaned conditions by extract name."""
    per_code = _active_clinical(conditions, code_map).groupBy("extract_name", "category", "source", "snomed_code").agg(
        F.count(F.lit(1)).alias("n")
    )
    counted = per_code.groupBy("extract_name", "category", "source").agg(
        F.sum("n").alias("n"), F.count("snomed_code").alias("code_count")
    )
    return counted.withColumn("share", F.col("n") / F.sum("n").over(Window.partitionBy("extract_name")))


def unmapped_condition_codes(conditions: dict[str, DataFrame], code_map: DataFrame) -> DataFrame:
    """Codes without a mapping, with the patients they affect and whether trimming alone would map them."""
    rows = _active_clinical(conditions, code_map).filter(F.col("mapped").isNull() & F.col("snomed_code").isNotNull())
    codes = (
        rows.groupBy("snomed_code", "patient_id").agg(F.min("snomed_description").alias("description"))
        .groupBy("snomed_code").agg(F.min("description").alias("description"), F.count("patient_id").alias("patient_count"))
    )
    known = code_map.select(F.col("snomed_code").alias("trimmed"), F.lit(1).alias("found")).distinct()
    return codes.join(known, F.trim("snomed_code") == F.col("trimmed"), "left").select(
        "snomed_code", "description", "patient_count", F.coalesce("found", F.lit(0)).alias("maps_when_trimmed")
    )


def cleaning_completeness(patients: DataFrame, encounters: DataFrame, medications: DataFrame, conditions: DataFrame) -> DataFrame:
    """Five counts over the cleaned tables; the first two are 0 after correct cleaning."""
    per_patient = medications.groupBy("patient_id").agg(F.count(F.lit(1)).alias("n"))
    orphaned = per_patient.join(patients.select("patient_id"), "patient_id", "left_anti")
    routed = (F.col("complication_category") == "excluded_field_error") & F.col("icd10_code").isNotNull()
    checks = [
        ("Orphaned medications", orphaned, F.sum("n")),
        ("Encounters NULL fhir_status", encounters, F.count_if(F.col("fhir_status").isNull())),
        ("Patients with age", patients, F.count("age")),
        ("Patients with obs window", patients, F.count("observation_window_start")),
        ("Step0 — field_error icd10 routed", conditions, F.count_if(routed)),
    ]
    out = None
    for name, df, result in checks:
        row = df.agg(F.coalesce(result, F.lit(0)).cast("bigint").alias("result")).select(F.lit(name).alias("check_name"), "result")
        out = row if out is None else out.unionByName(row)
    return out


def marker_unit_profile(observations: DataFrame) -> DataFrame:
    """Readings, patients and value range per code and unit; more than one unit makes a code's values incomparable.

    The exact median comes from counts per distinct value. These are written in ranges of values, each
    held by one task; only the range with the median is looked into, so no task holds all values of a code.
    """
    rows = observations.filter(F.col("value_numeric").isNotNull()).select(
        "loinc_code", F.col("units").alias("unit"), "value_numeric", "patient_id"
    )
    keys = ["loinc_code", "unit"]
    value = F.col("value_numeric")
    values = rows.groupBy(*keys, "value_numeric").agg(F.count(F.lit(1)).alias("k"))
    values = materialize(values.repartitionByRange(*keys, "value_numeric").withColumn("part", F.spark_partition_id()), "value-counts")
    whole = Window.partitionBy(*keys)
    upto = whole.orderBy("part")
    parts = values.groupBy(*keys, "part").agg(F.sum("k").alias("size"), F.min(value).alias("low"), F.max(value).alias("high"))
    parts = parts.withColumns({"before": F.sum("size").over(upto) - F.col("size"), "n": F.sum("size").over(whole)})
    # The one or two middle readings, by their place in the order of values.
    places = F.array_distinct(F.array(F.floor((F.col("n") + 1) / 2), F.floor((F.col("n") + 2) / 2)))
    middle = parts.withColumn("place", F.explode(places)).filter("place > before AND place <= before + size")
    same_part = (F.col("v.loinc_code") == F.col("m.loinc_code")) & F.col("v.unit").eqNullSafe(F.col("m.unit")) & (F.col("v.part") == F.col("m.part"))
    near = values.alias("v").join(middle.alias("m"), same_part).select("v.*", "place", "before")
    running = F.sum("k").over(Window.partitionBy(*keys, "part", "place").orderBy("value_numeric"))
    medians = (
        near.withColumn("upto", F.col("before") + running).filter("upto >= place")
        .groupBy(*keys, "place").agg(F.min(value).alias("at_place"))
        .groupBy(*keys).agg(F.avg("at_place").alias("median_value"))
    )
    ranges = parts.groupBy(*keys, "n").agg(F.min("low").alias("min_value"), F.max("high").alias("max_value"))
    same_unit = (F.col("r.loinc_code") == F.col("m.loinc_code")) & F.col("r.unit").eqNullSafe(F.col("m.unit"))
    profile = ranges.alias("r").join(medians.alias("m"), same_unit).select("r.*", "median_value")
    patients = rows.select(*keys, "patient_id").distinct().groupBy(*keys).agg(F.count("patient_id").alias("patient_count"))
    same = (F.col("p.loinc_code") == F.col("q.loinc_code")) & F.col("p.unit").eqNullSafe(F.col("q.unit"))
    joined = profile.alias("p").join(patients.alias("q"), same)
    return joined.select(
        "p.loinc_code", "p.unit", "n", "patient_count", "min_value", "median_value", "max_value",
        F.count("p.unit").over(Window.partitionBy("p.loinc_code")).alias("unit_count"),
    )


def reading_recall_list(
    cohort: DataFrame, patients: DataFrame, observations: DataFrame, window: DataFrame, cfg: C.RiskConfig = C.DEFAULT
) -> DataFrame:
    """Living cohort patients and markers without a reading in the scoring window, with the last one before it."""
    living = patients.filter(F.col("deathdate").isNull()).select("patient_id")
    markers = F.explode(F.array(*[F.lit(m) for m in C.SCORED_MARKERS])).alias("loinc_code")
    pairs = cohort.select("patient_id").join(living, "patient_id", "left_semi").select("patient_id", markers)
    seen = window.select("patient_id", "loinc_code").distinct()
    earlier = (
        observations.filter(
            F.col("loinc_code").isin(*C.SCORED_MARKERS)
            & F.col("value_numeric").isNotNull()
            & (F.col("value_excluded") == 0)
            & (F.col("observation_date") < F.lit(cfg.window_start))
        )
        .groupBy("patient_id", "loinc_code").agg(F.max("observation_date").alias("last_reading_date"))
    )
    missing = pairs.join(seen, ["patient_id", "loinc_code"], "left_anti").join(earlier, ["patient_id", "loinc_code"], "left")
    return missing.withColumn("days_since", F.datediff(F.lit(cfg.snapshot_date), "last_reading_date"))


def band_transitions(previous: DataFrame, current: DataFrame) -> DataFrame:
    """Band and driver of each patient banded in either of two runs, and how they changed."""

    def side(run: DataFrame, name: str) -> DataFrame:
        return run.filter(F.col("final_band").isNotNull()).select(
            "patient_id", F.col("final_band").alias(f"{name}_band"), F.col("band_driver_marker").alias(f"{name}_driver")
        )

    before, now = F.col("previous_band"), F.col("current_band")
    change = (
        F.when(before.isNull(), "new").when(now.isNull(), "gone").when(now > before, "up").when(now < before, "down").otherwise("same")
    )
    changed = F.coalesce(F.col("previous_driver") != F.col("current_driver"), F.lit(False)).cast("int")
    return side(previous, "previous").join(side(current, "current"), "patient_id", "full").select(
        "patient_id", "previous_band", "current_band", change.alias("change"), "previous_driver", "current_driver",
        changed.alias("driver_changed"),
    )


def guideline_changes(before: DataFrame, after: DataFrame) -> DataFrame:
    """Patients per CVD status and bands under two sets of thresholds; input: patient_id, cvd_status, final_band, breach_count."""
    # Both sides grow with the number of patients, so neither is broadcast.
    joined = before.alias("b").join(after.alias("a").hint("merge"), "patient_id")
    more = F.count_if(F.col("a.breach_count") > F.col("b.breach_count"))
    return joined.groupBy(
        F.col("b.cvd_status").alias("cvd_status"), F.col("b.final_band").alias("band_before"), F.col("a.final_band").alias("band_after")
    ).agg(F.count(F.lit(1)).alias("n"), more.alias("newly_breached"))


def exceedance_changes(reported: DataFrame, final: DataFrame) -> DataFrame:
    """Patients per month and marker whose monthly exceedance was added, removed or changed since it was reported."""
    keys = ["score_month", "loinc_code", "patient_id"]
    before = reported.select(*keys, F.col("mean_i_month").alias("before"), F.lit(True).alias("was_reported"))
    after = final.select(*keys, F.col("mean_i_month").alias("after"), F.lit(True).alias("is_final"))
    both = before.join(after, keys, "full")
    was, now = F.col("was_reported").isNotNull(), F.col("is_final").isNotNull()
    return both.groupBy("score_month", "loinc_code").agg(
        F.count_if(was).alias("reported_count"),
        F.count_if(now).alias("final_count"),
        F.count_if(was & now & (F.abs(F.col("after") - F.col("before")) > 0.00001)).alias("changed"),
        F.count_if(~was).alias("added"),
        F.count_if(~now).alias("removed"),
    )


def acute_after(encounters: DataFrame, days: DataFrame, cfg: C.RiskConfig = C.DEFAULT) -> DataFrame:
    """The first acute encounter of each patient in the year after each of ``days`` (snapshot_date, a few rows)."""
    acute = encounters.filter(F.col("encounter_class").isin(*cfg.acute_classes) & F.col("encounter_date").isNotNull())
    in_time = (F.col("encounter_date") > F.col("snapshot_date")) & (F.col("encounter_date") <= F.add_months("snapshot_date", 12))
    per_day = acute.groupBy("patient_id", "encounter_date").agg(F.count(F.lit(1)).alias("n"))
    followed = per_day.join(F.broadcast(days), in_time)
    return followed.groupBy("patient_id", "snapshot_date").agg(F.min("encounter_date").alias("event_date"))


def band_outcome_rates(outcomes: DataFrame) -> DataFrame:
    """Share of patients with an event per snapshot and band, and its ratio to the share of all patients of the snapshot."""
    bands = outcomes.groupBy("snapshot_date", "final_band").agg(
        F.count(F.lit(1)).alias("n"), F.count_if(F.col("event_date").isNotNull()).alias("events")
    )
    whole = Window.partitionBy("snapshot_date")  # a row for each band
    rate = F.col("events") / F.col("n")
    overall = F.sum("events").over(whole) / F.sum("n").over(whole)
    return bands.select(
        F.col("snapshot_date").alias("cutoff_date"), "final_band", "n", "events",
        (100 * F.col("events") / F.col("n")).alias("event_rate_pct"), F.try_divide(rate, overall).alias("lift"),
    )


def follow_up(banded: DataFrame, patients: DataFrame, events: DataFrame, day: dt.date) -> DataFrame:
    """Days from ``day`` to each living patient's first event, death or the end of the year, and whether it was an event."""
    deaths = patients.select("patient_id", "deathdate")
    alive = banded.join(deaths, "patient_id", "left").filter(F.coalesce(F.col("deathdate") > F.lit(day), F.lit(True)))
    last = F.least("deathdate", F.add_months(F.lit(day), 12))
    is_event = F.coalesce(F.col("event_date") <= last, F.lit(False))
    return alive.join(events.select("patient_id", "event_date"), "patient_id", "left").select(
        "final_band", F.datediff(F.when(is_event, F.col("event_date")).otherwise(last), F.lit(day)).alias("day"), is_event.alias("is_event")
    )


def survival_curve(followed: DataFrame) -> DataFrame:
    """Share of each band still without an event after every day that has one.

    Patients are counted per band and day first, so the running steps see one row a day at most.
    """
    days = followed.groupBy("final_band", "day").agg(F.count(F.lit(1)).alias("n"), F.count_if("is_event").alias("events"))
    band = Window.partitionBy("final_band")
    days = days.withColumn("at_risk", F.sum("n").over(band.orderBy(F.desc("day")))).filter("events > 0")
    survival = F.product(1 - F.col("events") / F.col("at_risk")).over(band.orderBy("day"))
    return days.select("final_band", "day", "at_risk", "events", survival.alias("survival"))
