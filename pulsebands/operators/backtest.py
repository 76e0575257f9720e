"""Back-testing: do the temporal signals pick out patients with later acute care?

The holdout run scores only the first six months of the window (the same
scorer under ``config.holdout_config``) and watches acute encounters in the
following six. The cohort and CVD status still come from the final snapshot,
which leaks later information into the back-test; that is part of the design
and is documented, not fixed.

Every summary here is a conditional aggregation over patient-keyed rows, so
the group tables (at most two rows) come out of one global aggregate with
partial aggregation on the map side, never a cross join or a collect.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from pulsebands import config as C
from pulsebands.functions import round_half_up

FLAGGED, OTHER = "WORSENING_UNSTABLE", "OTHER"
COHORT_FLAGGED, COHORT_OTHER = "WORSENING + UNSTABLE", "All other patients"

HOLDOUT_SCORE_COLUMNS = (
    "patient_id", "loinc_code", "marker_name", "data_tier", "mean_x", "mean_i", "trajectory", "variance_score",
)


def holdout_signals(holdout_markers: DataFrame, cfg: C.RiskConfig) -> DataFrame:
    """Per patient with a temporal marker row in any tier: worsening, unstable, both."""
    rows = holdout_markers.filter(F.col("loinc_code").isin(*C.TEMPORAL_MARKERS))
    worsening = F.max(F.when(F.col("trajectory") == "WORSENING", 1).otherwise(0))
    unstable = F.max(F.when(F.round(F.col("variance_score"), 10) > cfg.variance_threshold, 1).otherwise(0))
    agg = rows.groupBy("patient_id").agg(worsening.alias("is_worsening"), unstable.alias("is_unstable"))
    return agg.select(
        "patient_id",
        F.col("is_worsening").cast("int").alias("is_worsening"),
        F.col("is_unstable").cast("int").alias("is_unstable"),
        (F.col("is_worsening") + F.col("is_unstable")).cast("int").alias("risk_score"),
        ((F.col("is_worsening") == 1) & (F.col("is_unstable") == 1)).cast("int").alias("is_worsening_unstable"),
    )


def outcome_events(encounters: DataFrame, cfg: C.RiskConfig, cutoff: dt.date) -> DataFrame:
    """Patients (in the cohort or not) with an acute encounter in (cutoff, window end]."""
    acute = encounters.filter(
        F.col("encounter_class").isin(*cfg.acute_classes)
        & (F.col("encounter_date") > F.lit(cutoff))
        & (F.col("encounter_date") <= F.lit(cfg.window_end))
    )
    return acute.select("patient_id").distinct().withColumn("had_acute_encounter", F.lit(1))


def _pct(num: Column, den: Column, places: int | None) -> Column:
    value = F.try_divide(100 * num, den)
    return value if places is None else round_half_up(value, places)


def _two_groups(df: DataFrame, flagged: Column, labels: tuple[str, str], event: Column) -> DataFrame:
    """n and events for the flagged group and the rest, from one global aggregate."""
    agg = df.agg(
        F.count_if(flagged).alias("n1"),
        F.count_if(flagged & event).alias("e1"),
        F.count_if(~flagged).alias("n2"),
        F.count_if(~flagged & event).alias("e2"),
    )
    groups = F.array(
        F.struct(F.lit(labels[0]).alias("group_label"), F.col("n1").alias("n"), F.col("e1").alias("events"), F.lit(1).alias("display_order")),
        F.struct(F.lit(labels[1]).alias("group_label"), F.col("n2").alias("n"), F.col("e2").alias("events"), F.lit(2).alias("display_order")),
    )
    rates = agg.select(
        F.inline(groups),
        _pct(F.col("e1"), F.col("n1"), None).alias("_flagged_rate"),
        _pct(F.col("e2"), F.col("n2"), None).alias("_other_rate"),
    )
    return rates.filter(F.col("n") > 0).withColumns(
        {"n": F.col("n").cast("bigint"), "events": F.col("events").cast("bigint")}
    )


def _with_outcome(df: DataFrame, outcomes: DataFrame) -> DataFrame:
    return df.join(outcomes.select("patient_id", F.lit(True).alias("_event")), "patient_id", "left").withColumn(
        "_event", F.coalesce(F.col("_event"), F.lit(False))
    )


def holdout_contingency(signals: DataFrame, outcomes: DataFrame) -> DataFrame:
    rows = _with_outcome(signals, outcomes)
    groups = _two_groups(rows, F.col("is_worsening_unstable") == 1, (FLAGGED, OTHER), F.col("_event"))
    return groups.select("group_label", "n", "events", _pct(F.col("events"), F.col("n"), 1).alias("event_pct"))


def holdout_lift(signals: DataFrame, outcomes: DataFrame) -> DataFrame:
    """Both event rates unrounded and their ratio to 2 places; NULL on a zero or missing rate."""
    rows = _with_outcome(signals, outcomes)
    flagged = F.col("is_worsening_unstable") == 1
    agg = rows.agg(
        F.count_if(flagged).alias("n1"),
        F.count_if(flagged & F.col("_event")).alias("e1"),
        F.count_if(~flagged).alias("n2"),
        F.count_if(~flagged & F.col("_event")).alias("e2"),
    )
    flagged_rate = _pct(F.col("e1"), F.col("n1"), None)
    other_rate = _pct(F.col("e2"), F.col("n2"), None)
    return agg.select(
        flagged_rate.alias("flagged_event_rate_pct"),
        other_rate.alias("other_event_rate_pct"),
        round_half_up(F.try_divide(flagged_rate, F.when(other_rate != 0, other_rate)), 2).alias("lift"),
    )


def holdout_prevalence(signals: DataFrame) -> DataFrame:
    agg = signals.agg(
        F.count(F.lit(1)).alias("total_patients"), F.count_if(F.col("is_worsening_unstable") == 1).alias("flagged")
    )
    return agg.select(
        F.col("total_patients").cast("bigint"),
        F.col("flagged").cast("bigint"),
        _pct(F.col("flagged"), F.col("total_patients"), 2).alias("flagged_pct"),
    )


def holdout_cohort_comparison(cohort: DataFrame, signals: DataFrame, outcomes: DataFrame) -> DataFrame:
    rows = _with_outcome(cohort.select("patient_id"), outcomes).join(
        signals.select("patient_id", "is_worsening_unstable"), "patient_id", "left"
    )
    flagged = F.coalesce(F.col("is_worsening_unstable") == 1, F.lit(False))
    groups = _two_groups(rows, flagged, (COHORT_FLAGGED, COHORT_OTHER), F.col("_event"))
    return groups.select("group_label", "n", "events", _pct(F.col("events"), F.col("n"), 1).alias("event_pct"))


def holdout_vs_full(signals: DataFrame, temporal: DataFrame) -> DataFrame:
    t0 = signals.agg(F.count(F.lit(1)).alias("n"), F.count_if(F.col("is_worsening_unstable") == 1).alias("flagged"))
    full = temporal.agg(
        F.count(F.lit(1)).alias("n"),
        F.count_if((F.col("system_trajectory") == "WORSENING") & (F.col("system_variance") == "UNSTABLE")).alias("flagged"),
    )
    both = t0.select(F.lit("T0_window").alias("window_label"), "n", "flagged").unionByName(
        full.select(F.lit("full_window").alias("window_label"), "n", "flagged")
    )
    return both.select(
        "window_label",
        F.col("n").cast("bigint"),
        F.col("flagged").cast("bigint"),
        _pct(F.col("flagged"), F.col("n"), 1).alias("pct"),
    )


def holdout_flagged_patients(cohort: DataFrame, signals: DataFrame, outcomes: DataFrame) -> DataFrame:
    flagged = signals.filter(F.col("is_worsening_unstable") == 1).select("patient_id")
    rows = cohort.select("patient_id", "cvd_status").join(flagged, "patient_id", "left_semi")
    out = _with_outcome(rows, outcomes).select(
        "patient_id", "cvd_status", F.col("_event").cast("int").alias("had_outcome")
    )
    return out.orderBy(F.col("had_outcome").desc(), "patient_id")


def holdout_counts(
    months: DataFrame, monthly: DataFrame, markers: DataFrame, signals: DataFrame, outcomes: DataFrame
) -> DataFrame:
    """One row of volumes: each table is counted on its own, then the counts are pivoted.

    ``months`` are the roll-up rows of cohort patients, whose counts add up to the readings.
    """
    parts = [
        months.agg(F.coalesce(F.sum("reading_count"), F.lit(0)).alias("v")).select(F.lit("n_readings").alias("k"), "v"),
        monthly.agg(F.count(F.lit(1)).alias("v")).select(F.lit("n_monthly_rows").alias("k"), "v"),
        markers.agg(F.count(F.lit(1)).alias("v")).select(F.lit("n_marker_rows").alias("k"), "v"),
        signals.agg(F.count(F.lit(1)).alias("v")).select(F.lit("n_patients").alias("k"), "v"),
        signals.agg(F.count_if(F.col("is_worsening_unstable") == 1).alias("v")).select(F.lit("n_flagged").alias("k"), "v"),
        outcomes.agg(F.count(F.lit(1)).alias("v")).select(F.lit("n_outcome_patients").alias("k"), "v"),
    ]
    stacked = parts[0]
    for p in parts[1:]:
        stacked = stacked.unionByName(p)
    names = ("n_readings", "n_monthly_rows", "n_marker_rows", "n_patients", "n_flagged", "n_outcome_patients")
    return stacked.agg(*[F.max(F.when(F.col("k") == n, F.col("v"))).cast("bigint").alias(n) for n in names])


def validation_summary(cohort: DataFrame, temporal: DataFrame, outcomes: DataFrame) -> DataFrame:
    """Full-window signal groups over the cohort, with lift on the flagged row.

    The signals use the same months as the outcomes, so this describes
    association within the window; it is not a forecast test.
    """
    flagged_ids = temporal.filter(
        (F.col("system_trajectory") == "WORSENING") & (F.col("system_variance") == "UNSTABLE")
    ).select("patient_id", F.lit(True).alias("_flagged"))
    rows = _with_outcome(cohort.select("patient_id"), outcomes).join(flagged_ids, "patient_id", "left")
    groups = _two_groups(rows, F.coalesce(F.col("_flagged"), F.lit(False)), (COHORT_FLAGGED, COHORT_OTHER), F.col("_event"))
    lift = round_half_up(F.try_divide(F.col("_flagged_rate"), F.when(F.col("_other_rate") != 0, F.col("_other_rate"))), 2)
    return groups.select(
        "group_label",
        "n",
        "events",
        _pct(F.col("events"), F.col("n"), 1).alias("event_rate_pct"),
        F.when(F.col("display_order") == 1, lift).alias("lift_ratio"),
        F.col("display_order").cast("int"),
    )
