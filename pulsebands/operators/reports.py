"""Summary reports and drill-down tables over the scoring results.

Summaries (funnel, band causes, drivers, band shares) are global or
few-group aggregates with partial aggregation on the map side. Drill-down
tables (patient summary, marker detail, monthly series) keep one row per
patient, marker or month and are keyed by patient, so they join and window
without a global sort.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from pulsebands import config as C
from pulsebands.functions import round_half_up

# Causes of a final band, in the order they are tested.
BMI_CAUSE = "Elevated by BMI floor (NICE CG189)"
CAP_CAUSE = "Cap applied — maximum Band 4"
TEMPORAL_CAUSE = "Elevated by temporal signal (trajectory/variance)"
DYNAMIC_CAUSE = "Scored from dynamic markers only"

# Short series labels of the monthly chart, keyed by LOINC code.
SERIES_LABELS = {C.SBP: "SBP", C.HBA1C: "HbA1c", C.LDL: "LDL"}

SUFFICIENCY_COLOURS = {C.DATA_SUFFICIENT: "BLUE", C.PARTIALLY_SUFFICIENT: "YELLOW"}


def _count_rows(df: DataFrame, order: int, stage: str) -> DataFrame:
    return df.agg(F.count(F.lit(1)).alias("n")).select(
        F.lit(order).cast("int").alias("stage_order"), F.lit(stage).alias("stage"), F.col("n").cast("bigint")
    )


def cohort_funnel(patients: DataFrame, cohort: DataFrame, priority: DataFrame, temporal: DataFrame) -> DataFrame:
    parts = [
        _count_rows(patients, 1, "Source Patients"),
        _count_rows(cohort, 2, "Cardiometabolic Cohort"),
        _count_rows(priority, 3, "Scored"),
        _count_rows(temporal, 4, "Temporally Evaluable"),
    ]
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


def band_cause(cfg: C.RiskConfig = C.DEFAULT) -> Column:
    """First matching cause of a patient's final band."""
    temporal = (F.col("trajectory_adjust") == 1) | (F.col("variance_adjust") == 1)
    return (
        F.when(F.col("bmi_floor") > F.col("dynamic_base_band"), BMI_CAUSE)
        .when(F.col("interim_band") > cfg.max_band, CAP_CAUSE)
        .when(temporal, TEMPORAL_CAUSE)
        .otherwise(DYNAMIC_CAUSE)
    )


def band_migration(bands: DataFrame, cfg: C.RiskConfig = C.DEFAULT) -> DataFrame:
    return bands.groupBy(band_cause(cfg).alias("final_adjustment")).agg(F.count(F.lit(1)).cast("bigint").alias("n"))


def driver_comparison(priority: DataFrame, bands: DataFrame) -> DataFrame:
    raw = (
        priority.filter(F.col("worst_marker_name").isNotNull())
        .groupBy(F.col("worst_marker_name").alias("marker"))
        .agg(F.count(F.lit(1)).alias("n"))
        .select(F.lit("Raw Worst Marker").alias("comparison"), "marker", "n")
    )
    after = (
        bands.groupBy(F.col("band_driver_marker").alias("marker"))
        .agg(F.count(F.lit(1)).alias("n"))
        .select(F.lit("After Floor Rule").alias("comparison"), "marker", "n")
    )
    return raw.unionByName(after).select("comparison", "marker", F.col("n").cast("bigint"))


def band_distribution(bands: DataFrame, cfg: C.RiskConfig = C.DEFAULT) -> DataFrame:
    """Patients and share per final band, from one global aggregate over the band range."""
    band_range = range(1, cfg.max_band + 1)
    agg = bands.agg(
        F.count("final_band").alias("total"), *[F.count_if(F.col("final_band") == b).alias(f"b{b}") for b in band_range]
    )
    rows = F.array(*[F.struct(F.lit(b).alias("final_band"), F.col(f"b{b}").alias("n")) for b in band_range])
    out = agg.select(F.inline(rows), "total").filter(F.col("n") > 0)
    return out.select(
        F.col("final_band").cast("int"),
        F.col("n").cast("bigint"),
        round_half_up(F.try_divide(100 * F.col("n"), F.col("total")), 1).alias("pct"),
    )


def patient_summary(bands: DataFrame, priority: DataFrame, temporal: DataFrame) -> DataFrame:
    p = priority.select("patient_id", "breach_count", "worst_marker_name", "patient_string")
    t = temporal.select("patient_id", "system_trajectory", "system_variance")
    joined = bands.select("patient_id", "final_band", "cvd_status", "band_driver_marker", "data_sufficiency_display").join(
        p, "patient_id", "left"
    ).join(t, "patient_id", "left")
    colour = F.coalesce(
        F.when(F.col("data_sufficiency_display") == C.DATA_SUFFICIENT, "BLUE").when(
            F.col("data_sufficiency_display") == C.PARTIALLY_SUFFICIENT, "YELLOW"
        ),
        F.lit("GREY"),
    )
    alert = F.coalesce(
        ((F.col("system_trajectory") == "WORSENING") & (F.col("system_variance") == "UNSTABLE")).cast("int"), F.lit(0)
    )
    return joined.select(
        "patient_id", "final_band", "cvd_status", "band_driver_marker", "system_trajectory", "system_variance",
        "breach_count", "worst_marker_name", "patient_string", colour.alias("sufficiency_colour"), alert.alias("alert"),
    )


def marker_detail(markers: DataFrame, cfg: C.RiskConfig = C.DEFAULT) -> DataFrame:
    v = F.round(F.col("variance_score"), 10)
    state = F.when(v > cfg.variance_threshold, "UNSTABLE").when(v.isNotNull(), "STABLE")
    return markers.select(
        "patient_id",
        "marker_name",
        round_half_up(F.col("mean_i"), 4).alias("mean_i"),
        F.translate(F.col("data_tier"), "_", " ").alias("tier_label"),
        "trajectory",
        state.alias("variance_state"),
    )


def monthly_series(monthly: DataFrame) -> DataFrame:
    """Month-ordered exceedance points per patient and series, with a patient signal flag.

    Both windows are partitioned by patient, after the monthly roll-up, so a
    partition holds at most a patient's months.
    """
    code = F.col("loinc_code")
    label = None
    for loinc, name in SERIES_LABELS.items():
        label = F.when(code == loinc, name) if label is None else label.when(code == loinc, name)
    rows = monthly.filter(code.isin(*SERIES_LABELS)).withColumn("series", label)
    by_series = Window.partitionBy("patient_id", "series").orderBy("score_month")
    by_patient = Window.partitionBy("patient_id")
    signal = F.max(F.coalesce(F.round(F.col("mean_i_month"), 10) > 0, F.lit(False))).over(by_patient)
    return rows.select(
        "patient_id",
        "series",
        "score_month",
        "mean_i_month",
        F.row_number().over(by_series).cast("int").alias("point_no"),
        signal.alias("has_signal"),
    )


def patient_search(summary: DataFrame, q: str, limit: int = 10) -> DataFrame:
    """Scored patients whose id contains ``q`` ignoring case; the first ``limit`` by id.

    A fragment shorter than two characters after trimming finds nothing.
    The limit is the feature (a search box shows the first page), and Spark
    plans it as a per-partition top-k before one small merge.
    """
    needle = (q or "").strip().lower()
    rows = summary.select("patient_id", "final_band", "cvd_status")
    if len(needle) < 2:
        return rows.limit(0)
    hits = rows.filter(F.lower(F.col("patient_id")).contains(F.lit(needle)))
    return hits.orderBy("patient_id").limit(limit)
