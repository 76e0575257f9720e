"""Risk banding: marker tiers, the dynamic band, the BMI floor, temporal
adjustments and the final band per scored patient.

Inputs are marker rows (at most five per patient), so the pivot to one wide
row per patient is a plain conditional aggregation keyed by patient.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from pulsebands import config as C

def data_tier_code(c: Column) -> Column:
    """Data tier as 3 (sufficient), 2 (partial) or 1 (insufficient), for fixed-width aggregation."""
    return F.when(c == C.DATA_SUFFICIENT, 3).when(c == C.PARTIALLY_SUFFICIENT, 2).when(c == C.DATA_INSUFFICIENT, 1)


def data_tier_name(c: Column) -> Column:
    return F.when(c == 3, C.DATA_SUFFICIENT).when(c == 2, C.PARTIALLY_SUFFICIENT).when(c == 1, C.DATA_INSUFFICIENT)


# Column suffix of each marker in the wide tier row.
TIER_COLUMNS = {C.SBP: "sbp", C.HBA1C: "hba1c", C.LDL: "ldl", C.BMI: "bmi", C.EGFR: "egfr"}


def _tier(value: Column, rule: C.TierRule) -> Column:
    a, b, c = rule.cuts
    v = F.round(value, 10)
    if rule.on_mean_i:
        return F.when(v.isNull() | (v == 0), 0).when(v <= b, 1).when(v <= c, 2).otherwise(3)
    if rule.ascending:
        return F.when(v < a, 0).when(v < b, 1).when(v < c, 2).otherwise(3)
    return F.when(v >= a, 0).when(v >= b, 1).when(v >= c, 2).otherwise(3)


def marker_tier(cfg: C.RiskConfig = C.DEFAULT) -> Column:
    code = F.col("loinc_code")
    expr = F.lit(None).cast("int")
    for loinc in C.SCORED_MARKERS:
        rule = cfg.tier_rule(loinc)
        source = F.col("mean_i") if rule.on_mean_i else F.col("mean_x")
        t = _tier(source, rule)
        if not rule.on_mean_i:
            t = F.when(F.col("mean_x").isNotNull(), t)
        if loinc == C.EGFR:
            t = F.when(F.col("data_tier") != C.DATA_INSUFFICIENT, t)
        expr = F.when(code == loinc, t).otherwise(expr)
    return expr.cast("int")


def marker_tiers(markers: DataFrame, cfg: C.RiskConfig = C.DEFAULT) -> DataFrame:
    return markers.withColumn("tier", marker_tier(cfg))


PATIENT_TIER_COLUMNS = (
    "patient_id", "tier_sbp", "tier_hba1c", "tier_ldl", "tier_bmi", "tier_egfr", "markers_scored_count",
    "marker_count_scored", "markers_missing_count",
)


def patient_tiers(rollup: DataFrame) -> DataFrame:
    """Wide tier row per patient from the patient roll-up (which pivots the tiers)."""
    return rollup.withColumn("marker_count_scored", F.col("markers_scored_count"))


def dynamic_band(wide: DataFrame) -> DataFrame:
    """Highest dynamic tier (NULL as -1) -> band; the first marker at that tier drives it."""
    tier_cols = {loinc: F.coalesce(F.col(f"tier_{TIER_COLUMNS[loinc]}"), F.lit(-1)) for loinc in C.DYNAMIC_DRIVER_ORDER}
    m = F.greatest(*tier_cols.values())
    driver = None
    for loinc in C.DYNAMIC_DRIVER_ORDER:
        name = C.MARKER_NAMES[loinc]
        driver = F.when(tier_cols[loinc] == m, name) if driver is None else driver.when(tier_cols[loinc] == m, name)
    return wide.withColumns(
        {
            "dynamic_base_band": (F.greatest(m, F.lit(0)) + 1).cast("int"),
            "band_driver_marker": driver,
        }
    )


def bmi_floor(dyn: DataFrame, cfg: C.RiskConfig = C.DEFAULT) -> DataFrame:
    floor = F.lit(1)
    for tier, value in sorted(cfg.bmi_floors):
        floor = F.when(F.col("tier_bmi") == tier, F.lit(value)).otherwise(floor)
    return (
        dyn.withColumn("bmi_floor", floor.cast("int"))
        .withColumn("base_band", F.greatest("dynamic_base_band", "bmi_floor"))
        .withColumn(
            "band_driver_marker",
            F.when(F.col("bmi_floor") > F.col("dynamic_base_band"), F.lit(C.MARKER_NAMES[C.BMI])).otherwise(F.col("band_driver_marker")),
        )
    )


def band_adjustment(floored: DataFrame, cfg: C.RiskConfig = C.DEFAULT) -> DataFrame:
    """Temporal steps, the cap and the recent-CVD floor.

    A step applies only to temporally evaluable patients (both a trend and a
    variance state), read from the same roll-up row, so no join is needed.
    """
    evaluable = F.col("_best").isNotNull() & F.coalesce(F.col("_has_var"), F.lit(False))
    traj = (evaluable & (F.col("_best") == 3)).cast("int")
    var = (evaluable & F.coalesce(F.col("_unstable"), F.lit(False))).cast("int")
    out = floored.withColumns({"trajectory_adjust": traj, "variance_adjust": var})
    out = out.withColumn("interim_band", (F.col("base_band") + F.col("trajectory_adjust") + F.col("variance_adjust")).cast("int"))
    out = out.withColumn("capped_band", F.least(F.col("interim_band"), F.lit(cfg.max_band)).cast("int"))
    final = F.when(F.col("cvd_status") == "RECENT", F.greatest(F.col("capped_band"), F.lit(cfg.recent_cvd_min_band))).otherwise(
        F.col("capped_band")
    )
    return out.withColumn("final_band", final.cast("int"))


BAND_COLUMNS = (
    "patient_id", "cvd_status", "tier_sbp", "tier_hba1c", "tier_bmi", "tier_ldl", "tier_egfr", "dynamic_base_band",
    "bmi_floor", "base_band", "trajectory_adjust", "variance_adjust", "final_band", "band_driver_marker",
    "data_sufficiency_display", "status", "scoring_bundle",
)
BAND_EXTRA = ("interim_band", "capped_band", "marker_count_scored", "markers_scored_count", "markers_missing_count")


def patient_bands(adjusted: DataFrame, cfg: C.RiskConfig = C.DEFAULT, extra: tuple[Column, ...] = ()) -> DataFrame:
    """Final band per scored patient with the driver's data tier and a data status.

    ``extra`` columns, computed from the same roll-up row, ride along (used to
    emit bands, priority text and temporal signals from one pass).
    """
    n = F.col("markers_scored_count")
    status = F.when(n == 0, "NO_DATA").when(n == 1, "SPARSE").when(n == 2, "PARTIAL").otherwise("ROBUST")
    display = None
    for loinc, suffix in TIER_COLUMNS.items():
        cond = F.col("band_driver_marker") == C.MARKER_NAMES[loinc]
        name = data_tier_name(F.col(f"_dt_{suffix}"))
        display = F.when(cond, name) if display is None else display.when(cond, name)
    display = F.coalesce(display, F.lit(C.DATA_INSUFFICIENT))
    no_data = F.col("status") == "NO_DATA"
    return (
        adjusted.withColumn("status", status)
        .withColumn("data_sufficiency_display", F.when(no_data, F.lit(C.DATA_INSUFFICIENT)).otherwise(display))
        .withColumn("final_band", F.when(no_data, F.lit(None).cast("int")).otherwise(F.col("final_band")))
        .withColumn("scoring_bundle", F.lit(cfg.bands_bundle))
        .select(*BAND_COLUMNS, *BAND_EXTRA, *extra)
    )
