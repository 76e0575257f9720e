"""Time-series scoring: scoring window, monthly exceedance, marker scores,
breaches, worst marker, priority strings and temporal signals.

Physical shape, chosen for skewed patients:

1. Readings are filtered at the scan (code, value, window) and get their
   acute flag from a join on the encounter id, a key with no hot values.
2. They are rolled up to (patient, marker, month) with map-side partial
   aggregation, so a patient holding a tenth of all readings still leaves
   each task as a few dozen rows.
3. Only these monthly rows meet the cohort, on ``patient_id``. Everything
   after that (marker aggregation, patient flags, breaches, tiers) is keyed by
   patient and reuses that one partitioning.

Monthly means sum readings as decimals, so they do not depend on partitioning.
Values are rounded to 10 places before any threshold, sign or tie comparison.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from pulsebands import config as C
from pulsebands.functions import one_place, round_half_up
from pulsebands.operators.bands import TIER_COLUMNS, data_tier_code, marker_tier

EXACT = "decimal(38,10)"
# Readings below this size are summed exactly, whatever their order; larger ones do not fit and are summed as doubles.
EXACT_BELOW = 1e12
WORSENING, IMPROVING, STABLE = "WORSENING", "IMPROVING", "STABLE"
UNSTABLE = "UNSTABLE"


def _r10(c: Column) -> Column:
    return F.round(c, 10)


def _marker_name(code: Column) -> Column:
    expr = None
    for k, v in C.MARKER_NAMES.items():
        expr = F.when(code == k, v) if expr is None else expr.when(code == k, v)
    return expr


def acute_encounter_flag(
    readings: DataFrame, encounters: DataFrame, cfg: C.RiskConfig, if_also: Column | None = None, encounter_fields: tuple[str, ...] = ()
) -> DataFrame:
    """Add ``is_acute_sbp``: SBP readings whose encounter class is acute (exact text).

    A further condition may compare the reading with ``encounter_fields`` of the encounter.

    Rows that cannot match (other markers, no encounter) join on their own id
    with a different tag, so they never match and never pile up in the
    partition of a NULL or constant key.
    """
    matchable = (F.col("loinc_code") == C.SBP) & F.col("encounter_id").isNotNull()
    left = readings.withColumns(
        {
            "_jk": F.when(matchable, F.col("encounter_id")).otherwise(F.col("observation_id").cast("string")),
            "_jt": F.when(matchable, F.lit(0)).otherwise(F.lit(1)),
        }
    )
    acute = (
        encounters.filter(F.col("encounter_class").isin(*cfg.acute_classes))
        .select(F.col("encounter_id").alias("_jk"), F.lit(0).alias("_jt"), F.lit(1).alias("_acute"), *encounter_fields)
        .dropDuplicates(["_jk"])
    )
    # Acute encounters grow with the input, so they are never broadcast.
    joined = left.join(acute.hint("merge"), ["_jk", "_jt"], "left")
    acute_sbp = F.col("_acute") if if_also is None else F.when(if_also, F.col("_acute"))
    return joined.withColumn("is_acute_sbp", F.coalesce(acute_sbp, F.lit(0))).drop("_jk", "_jt", "_acute", *encounter_fields)


def window_readings(observations: DataFrame, cfg: C.RiskConfig) -> DataFrame:
    """Usable readings of the five markers inside the window (filters reach the scan)."""
    return observations.filter(
        F.col("loinc_code").isin(*C.SCORED_MARKERS)
        & F.col("value_numeric").isNotNull()
        & (F.col("value_excluded") == 0)
        & F.col("observation_date").between(F.lit(cfg.window_start), F.lit(cfg.window_end))
    ).select("observation_id", "patient_id", "encounter_id", "loinc_code", "value_numeric", "observation_date", "value_excluded")


def window_candidates(typed_lines: DataFrame, cfg: C.RiskConfig) -> DataFrame:
    """Typed reading lines that can end up in the window: scored codes, dated from the day before the start.

    The birth-date repair moves a reading forward by one day at most, so a
    line dated the day before the window can still land in it.
    """
    start = F.date_sub(F.lit(cfg.window_start), 1)
    return typed_lines.filter(
        F.col("loinc_code").isin(*C.SCORED_MARKERS)
        & F.col("observation_date").between(start, F.lit(cfg.window_end))
    )


def scoring_window(observations: DataFrame, encounters: DataFrame, cohort: DataFrame, cfg: C.RiskConfig = C.DEFAULT) -> DataFrame:
    readings = window_readings(observations, cfg).join(cohort.select("patient_id"), "patient_id", "left_semi")
    flagged = acute_encounter_flag(readings, encounters, cfg)
    return flagged.select(
        "observation_id", "patient_id", "loinc_code", "value_numeric", "observation_date", "value_excluded", "is_acute_sbp"
    )


def month_rollup(flagged_readings: DataFrame, *keys: Column) -> DataFrame:
    """Readings per (patient, marker, month) and further ``keys``: all, non-acute, and the non-acute sum in two parts."""
    non_acute = F.col("is_acute_sbp") == 0
    is_large = F.abs("value_numeric") >= EXACT_BELOW
    return flagged_readings.groupBy(
        "patient_id", "loinc_code", F.date_format("observation_date", "yyyy-MM").alias("score_month"), *keys
    ).agg(
        F.count(F.lit(1)).alias("reading_count"),
        F.count(F.when(non_acute, F.col("value_numeric"))).alias("n_x"),
        F.sum(F.when(non_acute & ~is_large, F.col("value_numeric").cast(EXACT))).alias("sum_x"),
        F.sum(F.when(non_acute & is_large, F.col("value_numeric"))).alias("sum_large_x"),
    )


def _whole_sum(exact: str | Column, large: str | Column) -> Column:
    """Both parts of a sum as a double; NULL only if both are."""
    exact, large = (F.col(c) if isinstance(c, str) else c for c in (exact, large))
    return F.when(large.isNull(), exact.cast("double")).otherwise(F.coalesce(exact.cast("double"), F.lit(0.0)) + large)


def merged_months(months: DataFrame) -> DataFrame:
    """A roll-up with further keys, added up to one row per (patient, marker, month)."""
    sums = [F.sum(c).alias(c) for c in ("reading_count", "n_x", "sum_large_x")]
    return months.groupBy("patient_id", "loinc_code", "score_month").agg(*sums, F.sum("sum_x").cast(EXACT).alias("sum_x"))


def threshold_group(cohort: DataFrame) -> DataFrame:
    grp = F.when(F.col("cvd_status").isin("ESTABLISHED", "RECENT"), "CVD").otherwise("NONE")
    return cohort.select("patient_id", grp.alias("_grp"))


def cohort_fields(cohort: DataFrame) -> DataFrame:
    """Per cohort patient: threshold group, CVD status and condition count.

    These ride along with the monthly rows from the one cohort join, so the
    patient-level tables need no second join with the cohort.
    """
    grp = F.when(F.col("cvd_status").isin("ESTABLISHED", "RECENT"), "CVD").otherwise("NONE")
    return cohort.select("patient_id", grp.alias("_grp"), "cvd_status", "qof_condition_count")


def expanded_thresholds(thresholds: DataFrame) -> DataFrame:
    """Thresholds keyed by (group, marker): an 'ALL' row serves both groups.

    Turning the ``cvd_status = 'ALL' OR cvd_status = group`` lookup into an
    equi-join keeps it a (broadcast) hash join instead of a nested loop.
    """
    groups = F.when(F.col("cvd_status") == "ALL", F.array(F.lit("CVD"), F.lit("NONE"))).otherwise(F.array(F.col("cvd_status")))
    return thresholds.select(
        F.explode(groups).alias("_grp"),
        "loinc_code",
        "t_value",
        "unit",
        "guideline_source",
        "marker_name",
    )


def patient_thresholds(cohort: DataFrame, thresholds: DataFrame) -> DataFrame:
    """Threshold rows per cohort patient (at most two expanded rows per rule row)."""
    t = expanded_thresholds(thresholds).select("_grp", "loinc_code", "t_value", "unit", "guideline_source")
    return threshold_group(cohort).join(t, "_grp", "inner").drop("_grp")


def cohort_months(months: DataFrame, cohort: DataFrame, thresholds: DataFrame) -> DataFrame:
    """Monthly rows of cohort patients with threshold, monthly mean and clamped exceedance.

    All-acute months keep a NULL mean here: they still count as months of data
    for sufficiency, and are dropped from the monthly exceedance table.

    The monthly rows are hash-partitioned by patient once, here. After the
    roll-up a patient has at most a few dozen rows, so this shuffle is small
    and skew-free even for a patient holding a tenth of all readings; every
    later step (marker aggregation, patient windows, the patient roll-up) is
    keyed by patient and reuses this partitioning instead of shuffling again.
    The cohort grows with the number of patients, so it is never broadcast.
    """
    t = expanded_thresholds(thresholds).select("_grp", "loinc_code", "t_value")
    by_patient = months.repartition("patient_id")
    joined = by_patient.join(cohort_fields(cohort).hint("merge"), "patient_id", "inner").join(t, ["_grp", "loinc_code"], "left").drop("_grp")
    mean_x = F.when(F.col("n_x") > 0, _whole_sum("sum_x", "sum_large_x") / F.col("n_x"))
    exceed = (F.col("mean_x_month") - F.col("t_value")) / F.col("t_value")
    return joined.withColumn("mean_x_month", mean_x).withColumn(
        "mean_i_month", F.when(F.col("mean_x_month").isNotNull() & F.col("t_value").isNotNull(), F.greatest(F.lit(0.0), exceed))
    )


def monthly_exceedance(cmonths: DataFrame) -> DataFrame:
    return cmonths.filter(
        (F.col("loinc_code") != C.EGFR) & F.col("mean_x_month").isNotNull()
    ).select(
        "patient_id", "loinc_code", "score_month", "t_value", "mean_x_month", "mean_i_month",
        F.col("reading_count").cast("int").alias("reading_count"),
    )


def _tier_expr(obs_count: Column, months: Column, cfg: C.RiskConfig) -> Column:
    enough = obs_count >= cfg.min_readings
    return (
        F.when(enough & (months >= cfg.min_months), C.DATA_SUFFICIENT)
        .when(enough & (months == cfg.min_months - 1), C.PARTIALLY_SUFFICIENT)
        .otherwise(C.DATA_INSUFFICIENT)
    )


def _dead_band(code: Column, cfg: C.RiskConfig) -> Column:
    expr = F.lit(None).cast("double")
    for k, v in cfg.dead_bands:
        if v is not None:
            expr = F.when(code == k, F.lit(v)).otherwise(expr)
    return expr


def marker_aggregates(cmonths: DataFrame, cfg: C.RiskConfig = C.DEFAULT) -> DataFrame:
    """One fused aggregation per (patient, marker): sufficiency, severity, trend and variance."""
    has_i = F.col("mean_i_month").isNotNull()
    # Months as integers (year * 12 + month) keep every aggregate buffer
    # fixed-width, so Spark plans a hash aggregation rather than a sort.
    month_no = F.substring("score_month", 1, 4).cast("int") * 12 + F.substring("score_month", 6, 2).cast("int")
    scored_month = F.when(has_i, month_no)
    # CVD status and condition count depend on the patient only, so they
    # ride along as grouping keys instead of string aggregates.
    agg = cmonths.groupBy("patient_id", "loinc_code", "cvd_status", "qof_condition_count").agg(
        F.sum("reading_count").cast("int").alias("observation_count"),
        F.count(F.lit(1)).cast("int").alias("months_with_data"),
        F.first("t_value", ignorenulls=True).alias("threshold_applied"),
        F.avg("mean_x_month").alias("_mean_x_months"),
        F.avg("mean_i_month").alias("_mean_i_months"),
        F.var_pop("mean_i_month").alias("_var"),
        F.count("mean_i_month").alias("_n_i"),
        F.min_by("mean_i_month", scored_month).alias("_first_i"),
        F.max_by("mean_i_month", scored_month).alias("_last_i"),
        _whole_sum(F.sum("sum_x"), F.sum("sum_large_x")).alias("_sum_all"),
        F.sum("n_x").alias("_n_all"),
    )
    code = F.col("loinc_code")
    is_egfr = code == C.EGFR
    tier = _tier_expr(F.col("observation_count"), F.col("months_with_data"), cfg)
    agg = agg.withColumn("data_tier", tier)
    di = F.col("data_tier") == C.DATA_INSUFFICIENT
    t = F.col("threshold_applied")
    mean_x = F.when(is_egfr, F.round(F.col("_sum_all") / F.col("_n_all"), 4)).otherwise(F.col("_mean_x_months"))
    di_mean_i = F.when(F.col("mean_x").isNotNull() & t.isNotNull(), F.greatest(F.lit(0.0), (F.col("mean_x") - t) / t))
    mean_i = F.when(is_egfr, F.lit(None).cast("double")).when(di, di_mean_i).otherwise(F.col("_mean_i_months"))
    raw = F.when(
        ~is_egfr & ~di & (F.col("_n_i") >= 2), (F.col("_last_i") - F.col("_first_i")) / (F.col("_n_i") - 1)
    )
    r = _r10(F.col("trajectory_raw"))
    band = _dead_band(code, cfg)
    ds_trend = F.when(r > band, WORSENING).when(r < -band, IMPROVING).otherwise(STABLE)
    ps_trend = F.when(r > 0, WORSENING).when(r < 0, IMPROVING).otherwise(STABLE)
    trend = (
        F.when(r.isNull(), F.lit(None).cast("string"))
        .when(F.col("data_tier") == C.DATA_SUFFICIENT, ds_trend)
        .when(F.col("data_tier") == C.PARTIALLY_SUFFICIENT, ps_trend)
    )
    if cfg.missing_trend_is_stable:
        trend = F.when(~is_egfr & ~di & r.isNull(), STABLE).otherwise(trend)
    variance_ok = F.col("_n_i") >= 1
    if not cfg.keep_insufficient_variance:
        variance_ok = variance_ok & ~di
    variance = F.when(~is_egfr & variance_ok, F.col("_var"))
    return (
        agg.withColumn("mean_x", mean_x)
        .withColumn("mean_i", mean_i)
        .withColumn("trajectory_raw", raw)
        .withColumn("trajectory", trend)
        .withColumn("variance_score", variance)
        .withColumns(
            {
                "marker_name": _marker_name(code),
                "total_months": F.lit(cfg.total_months),
                "observation_coverage": F.round(F.col("months_with_data") / F.lit(cfg.total_months), 4),
                "marker_sufficiency": F.when(F.col("observation_count") >= cfg.min_readings, "SUFFICIENT").otherwise("PARTIAL"),
                "threshold_version": F.when(is_egfr, cfg.egfr_threshold_version).otherwise(cfg.threshold_version),
            }
        )
        .drop("_mean_x_months", "_mean_i_months", "_var", "_n_i", "_first_i", "_last_i", "_sum_all", "_n_all")
    )


def _trend_rank(c: Column) -> Column:
    return F.when(c == WORSENING, 3).when(c == IMPROVING, 2).when(c == STABLE, 1)


def _rank_trend(c: Column) -> Column:
    return F.when(c == 3, WORSENING).when(c == 2, IMPROVING).when(c == 1, STABLE)


def _temporal_row(cfg: C.RiskConfig) -> Column:
    return F.col("loinc_code").isin(*C.TEMPORAL_MARKERS) & F.col("data_tier").isin(C.DATA_SUFFICIENT, C.PARTIALLY_SUFFICIENT)


def marker_system_flags(markers: DataFrame, cfg: C.RiskConfig = C.DEFAULT) -> DataFrame:
    """Worst trend and variance state per patient, copied to the patient's non-eGFR rows.

    The window is over a patient's marker rows (at most five), after the
    monthly roll-up, so no patient is large here.
    """
    w = Window.partitionBy("patient_id")
    temporal = _temporal_row(cfg)
    has_rows = F.max(temporal.cast("int")).over(w) == 1
    best = F.max(F.when(temporal, _trend_rank(F.col("trajectory")))).over(w)
    unstable = F.max(F.when(temporal, F.coalesce(_r10(F.col("variance_score")) > cfg.variance_threshold, F.lit(False)))).over(w)
    sys_traj = F.when(has_rows, F.coalesce(_rank_trend(best), F.lit(C.DATA_INSUFFICIENT)))
    sys_var = F.when(has_rows, F.when(unstable, UNSTABLE).otherwise(STABLE))
    return markers.withColumns({"system_trajectory": sys_traj, "system_variance": sys_var}).withColumns(
        {
            "system_trajectory": F.when(F.col("loinc_code") != C.EGFR, F.col("system_trajectory")),
            "system_variance": F.when(F.col("loinc_code") != C.EGFR, F.col("system_variance")),
        }
    )


MARKER_SCORE_COLUMNS = (
    "patient_id", "loinc_code", "marker_name", "data_tier", "observation_count", "months_with_data",
    "mean_x", "threshold_applied", "mean_i", "trajectory_raw", "trajectory", "variance_score",
    "system_trajectory", "system_variance", "threshold_version",
)
MARKER_SCORE_EXTRA = ("total_months", "observation_coverage", "marker_sufficiency")


def marker_scores(cmonths: DataFrame, cfg: C.RiskConfig = C.DEFAULT) -> DataFrame:
    """Full marker score rows, plus coverage fields and the patient's cohort fields."""
    return marker_system_flags(marker_aggregates(cmonths, cfg), cfg).select(
        *MARKER_SCORE_COLUMNS, *MARKER_SCORE_EXTRA, "cvd_status", "qof_condition_count"
    )


def _breach_item() -> Column:
    return F.struct(
        (-_r10(F.col("mean_i"))).alias("k1"),
        F.lower(F.col("marker_name")).alias("k2"),
        F.col("marker_name").alias("name"),
        F.col("mean_x").alias("mean_x"),
        F.col("threshold_applied").alias("t"),
        F.col("mean_i").alias("mean_i"),
    )


def patient_rollup(markers: DataFrame, cfg: C.RiskConfig = C.DEFAULT) -> DataFrame:
    """One row per scored patient with every patient-level input of the later tables.

    A single aggregation over the patient's marker rows (at most five) yields
    the ordered breaches, the trend and variance states with their evidence,
    the sufficiency counts and each marker's tier. Priority scores, temporal
    signals and bands are projections of this row, so the marker rows are
    grouped once, on the partitioning they already have.
    """
    breach = F.coalesce(_r10(F.col("mean_i")) > 0, F.lit(False))
    temporal = _temporal_row(cfg)
    with_trend = temporal & F.col("trajectory").isNotNull()
    with_var = temporal & F.col("variance_score").isNotNull()
    over = F.coalesce(_r10(F.col("variance_score")) > cfg.variance_threshold, F.lit(False))

    def name_item(extra: Column) -> Column:
        return F.struct(F.lower("marker_name").alias("k"), F.col("marker_name").alias("name"), extra)

    tiered = markers.withColumn("tier", marker_tier(cfg))
    code = F.col("loinc_code")
    tier_aggs = []
    for loinc, suffix in TIER_COLUMNS.items():
        tier_aggs.append(F.max(F.when(code == loinc, F.col("tier"))).alias(f"tier_{suffix}"))
        tier_aggs.append(F.max(F.when(code == loinc, data_tier_code(F.col("data_tier")))).alias(f"_dt_{suffix}"))
    # Patient-level fields are grouping keys; all buffers stay fixed-width or
    # object-typed, so the roll-up is a hash aggregation.
    return tiered.groupBy(
        "patient_id", "cvd_status", F.col("qof_condition_count").cast("int").alias("condition_count")
    ).agg(
        F.count_if(breach).cast("int").alias("breach_count"),
        F.array_sort(F.collect_list(F.when(breach, _breach_item()))).alias("_breaches"),
        F.max(F.when(with_trend, _trend_rank(F.col("trajectory")))).alias("_best"),
        F.collect_list(F.when(with_trend, name_item(_trend_rank(F.col("trajectory")).alias("rank")))).alias("_traj_items"),
        F.bool_or(with_var).alias("_has_var"),
        F.bool_or(with_var & over).alias("_unstable"),
        F.collect_list(F.when(with_var, name_item(over.alias("over")))).alias("_var_items"),
        F.count_if(temporal & (F.col("data_tier") == C.DATA_SUFFICIENT)).cast("int").alias("markers_data_sufficient"),
        F.count_if(temporal & (F.col("data_tier") == C.PARTIALLY_SUFFICIENT)).cast("int").alias("markers_partially_sufficient"),
        *tier_aggs,
        F.count_if(F.col("tier").isNotNull()).cast("int").alias("markers_scored_count"),
        F.count_if(F.col("tier").isNull()).cast("int").alias("markers_missing_count"),
    )


def _breach_markers() -> Column:
    names = F.array_join(F.transform(F.col("_breaches"), lambda x: x["name"]), ", ")
    return F.when(F.col("breach_count") > 0, names).otherwise("none").alias("breach_markers")


def breach_summary(rollup: DataFrame) -> DataFrame:
    return rollup.select("patient_id", "breach_count", _breach_markers())


def _worst_columns() -> list[Column]:
    # The first breach in display order; NULL fields when there is none.
    w = F.try_element_at(F.col("_breaches"), F.lit(1))
    return [
        w["name"].alias("worst_marker_name"),
        w["mean_x"].alias("worst_marker_value"),
        w["t"].alias("worst_marker_threshold"),
        round_half_up(100 * w["mean_i"], 1).alias("worst_marker_deviation_pct"),
    ]


def worst_marker(rollup: DataFrame) -> DataFrame:
    return rollup.filter(F.col("breach_count") > 0).select("patient_id", *_worst_columns())


PRIORITY_COLUMNS = (
    "patient_id", "cvd_status", "breach_count", "breach_markers", "worst_marker_name", "worst_marker_value",
    "worst_marker_threshold", "worst_marker_deviation_pct", "condition_count", "patient_string", "scoring_bundle",
)


def priority_string() -> Column:
    """The readable priority string, built from the roll-up columns.

    ``{cvd_status} | {count} ({markers}) | {worst}:{mean_x}/{T} (+{pct}%) | {conditions}``,
    with ``NO_BREACH`` in place of the worst marker when there is none.
    """
    w = F.try_element_at(F.col("_breaches"), F.lit(1))
    pct = round_half_up(100 * w["mean_i"], 1)
    worst_text = F.concat(
        w["name"], F.lit(":"), one_place(w["mean_x"]), F.lit("/"), one_place(w["t"]), F.lit(" (+"), one_place(pct), F.lit("%)"),
    )
    return F.concat_ws(
        " | ",
        F.col("cvd_status"),
        F.concat(F.col("breach_count").cast("string"), F.lit(" ("), _breach_markers(), F.lit(")")),
        F.coalesce(worst_text, F.lit("NO_BREACH")),
        F.col("condition_count").cast("string"),
    )


def priority_scores(rollup: DataFrame, cfg: C.RiskConfig = C.DEFAULT) -> DataFrame:
    """One row per scored cohort patient with a readable priority string."""
    return rollup.select(
        "patient_id", "cvd_status", "condition_count", "breach_count", _breach_markers(), *_worst_columns(),
        priority_string().alias("patient_string"), F.lit(cfg.priority_bundle).alias("scoring_bundle"),
    ).select(*PRIORITY_COLUMNS)


def _evidence(items: Column, keep) -> Column:
    chosen = F.array_sort(F.filter(items, keep))
    return F.array_join(F.transform(chosen, lambda x: x["name"]), ", ")


def _system_trajectory_columns() -> list[Column]:
    return [
        _rank_trend(F.col("_best")).alias("system_trajectory"),
        _evidence(F.col("_traj_items"), lambda x: x["rank"] == F.col("_best")).alias("trajectory_evidence_markers"),
    ]


def _system_variance_columns() -> list[Column]:
    return [
        F.when(F.col("_unstable"), UNSTABLE).otherwise(STABLE).alias("system_variance"),
        _evidence(F.col("_var_items"), lambda x: x["over"] | ~F.col("_unstable")).alias("variance_evidence_markers"),
    ]


def system_trajectory(rollup: DataFrame) -> DataFrame:
    """Patients with a trend on a sufficient temporal marker: the worst trend and the markers showing it."""
    return rollup.filter(F.col("_best").isNotNull()).select("patient_id", *_system_trajectory_columns())


def system_variance(rollup: DataFrame) -> DataFrame:
    """Patients with a variance on a sufficient temporal marker: UNSTABLE if any exceeds the threshold."""
    return rollup.filter(F.col("_has_var")).select("patient_id", *_system_variance_columns())


TEMPORAL_COLUMNS = (
    "patient_id", "system_trajectory", "system_variance", "trajectory_evidence_markers", "variance_evidence_markers",
    "markers_data_sufficient", "markers_partially_sufficient", "temporal_string", "scoring_bundle",
)


def is_temporally_evaluable() -> Column:
    """A patient has both a trend state and a variance state."""
    return F.col("_best").isNotNull() & F.coalesce(F.col("_has_var"), F.lit(False))


def temporal_string() -> Column:
    """``{trend} ({markers}) | {variance state} ({markers})`` from the roll-up columns."""
    traj, traj_ev = _system_trajectory_columns()
    var, var_ev = _system_variance_columns()
    return F.concat(traj, F.lit(" ("), traj_ev, F.lit(") | "), var, F.lit(" ("), var_ev, F.lit(")"))


def temporal_result_columns() -> list[Column]:
    """Both system states and the temporal string; NULL unless the patient is temporally evaluable."""
    evaluable = is_temporally_evaluable()
    traj, _ = _system_trajectory_columns()
    var, _ = _system_variance_columns()
    return [
        F.when(evaluable, traj).alias("system_trajectory"),
        F.when(evaluable, var).alias("system_variance"),
        F.when(evaluable, temporal_string()).alias("temporal_string"),
    ]


def temporal_signals(rollup: DataFrame, cfg: C.RiskConfig = C.DEFAULT) -> DataFrame:
    """Patients with both system states, their sufficiency counts and a temporal string."""
    return rollup.filter(is_temporally_evaluable()).select(
        "patient_id", *_system_trajectory_columns(), *_system_variance_columns(),
        "markers_data_sufficient", "markers_partially_sufficient",
        temporal_string().alias("temporal_string"), F.lit(cfg.temporal_bundle).alias("scoring_bundle"),
    ).select(*TEMPORAL_COLUMNS)
