"""Reference SQL (DuckDB dialect) for the cohort, scoring and banding rules.

Built on the cleaned-table CTEs of ``clean_sql``. Written from the rules,
independently of the Spark code; tests compare the two. Doubles are rounded
to 10 places before any threshold, sign or tie comparison, as the Spark code
does, and half-up rounding is nudged by 1e-9 because DuckDB rounds the binary
value.
"""

from __future__ import annotations

from pulsebands.operators.clean_sql import CLEAN_CTES, INGEST_CTES


def scoring_ctes(window_start: str = "2025-04-06", window_end: str = "2026-04-06", holdout: bool = False) -> str:
    """Cohort, scoring and banding CTEs for one scoring window.

    ``holdout`` switches to the back-test's trend rules: every marker has a
    0.038 dead band, a sufficient marker without a trend is STABLE and
    variance is kept for insufficient markers.
    """
    dead_band = (
        "0.038"
        if holdout
        else "CASE loinc_code WHEN '8480-6' THEN 0.038 WHEN '4548-4' THEN 0.038 WHEN '18262-6' THEN 0.090 END"
    )
    missing_trend = "'STABLE'" if holdout else "NULL"
    di_variance = "m.v" if holdout else "CASE WHEN d.data_tier <> 'DATA_INSUFFICIENT' THEN m.v END"
    return f"""
acc AS (
  SELECT c.patient_id, c.snomed_code, c.onset_date, g.code_group
  FROM cl_conditions c JOIN cohort_codes g ON c.snomed_code = g.code
  WHERE c.complication_category = 'clinical_active' AND c.is_active = 1),
flags AS (
  SELECT patient_id,
         bool_or(code_group = 'qualifying') AS has_q, bool_or(code_group = 'ckd') AS has_ckd,
         bool_or(code_group IN ('diabetes', 'hypertension')) AS has_dm_htn,
         bool_or(code_group = 'acute_mi' AND onset_date >= DATE '2025-04-06') AS has_recent,
         bool_or(code_group = 'cvd') AS has_cvd,
         min(CASE WHEN code_group = 'cvd' THEN onset_date END) AS cvd_onset_date,
         count(DISTINCT CASE WHEN code_group = 'qualifying' THEN snomed_code END) AS qcount
  FROM acc GROUP BY patient_id),
qualifying AS (SELECT patient_id FROM flags WHERE has_q),
eligible AS (SELECT patient_id FROM flags WHERE has_q AND NOT (has_ckd AND NOT has_dm_htn)),
cvd AS (
  SELECT f.patient_id,
         CASE WHEN has_recent THEN 'RECENT' WHEN has_cvd THEN 'ESTABLISHED' ELSE 'NONE' END AS cvd_status,
         cvd_onset_date
  FROM flags f JOIN eligible e ON f.patient_id = e.patient_id),
burden AS (
  SELECT patient_id, CAST(qcount AS INTEGER) AS qof_condition_count,
         CASE WHEN qcount >= 2 THEN 1 ELSE 0 END AS multimorbidity_flag
  FROM flags WHERE has_q),
patient_cohort AS (
  SELECT p.patient_id, p.age, p.sex, p.deprivation_decile, 0 AS is_pregnant, b.qof_condition_count,
         b.multimorbidity_flag, v.cvd_status, v.cvd_onset_date, DATE '2026-04-06' AS cohort_entry_date,
         '20260406_COHORT_V1' AS cohort_version
  FROM cvd v JOIN burden b ON v.patient_id = b.patient_id JOIN cl_patients p ON v.patient_id = p.patient_id),
sw AS (
  SELECT o.observation_id, o.patient_id, o.loinc_code, o.value_numeric, o.observation_date, o.value_excluded,
         CASE WHEN o.loinc_code = '8480-6' AND o.encounter_id IN (
                SELECT encounter_id FROM cl_encounters WHERE encounter_class IN ('inpatient', 'emergency'))
              THEN 1 ELSE 0 END AS is_acute_sbp
  FROM cl_observations o
  WHERE o.patient_id IN (SELECT patient_id FROM patient_cohort)
    AND o.loinc_code IN ('8480-6', '4548-4', '18262-6', '39156-5', '33914-3')
    AND o.value_numeric IS NOT NULL AND o.value_excluded = 0
    AND o.observation_date BETWEEN DATE '{window_start}' AND DATE '{window_end}'),
pt AS (
  SELECT c.patient_id, t.loinc_code, t.t_value, t.unit, t.guideline_source
  FROM patient_cohort c JOIN marker_thresholds t
    ON t.cvd_status = 'ALL'
    OR t.cvd_status = CASE WHEN c.cvd_status IN ('ESTABLISHED', 'RECENT') THEN 'CVD' ELSE 'NONE' END),
me_raw AS (
  SELECT patient_id, loinc_code, strftime(observation_date, '%Y-%m') AS score_month,
         avg(CASE WHEN is_acute_sbp = 0 THEN value_numeric END) AS mean_x_month,
         CAST(count(*) AS INTEGER) AS reading_count
  FROM sw WHERE loinc_code <> '33914-3' GROUP BY ALL),
me AS (
  SELECT r.patient_id, r.loinc_code, r.score_month, pt.t_value, r.mean_x_month,
         greatest(0, (r.mean_x_month - pt.t_value) / pt.t_value) AS mean_i_month, r.reading_count
  FROM me_raw r LEFT JOIN pt ON r.patient_id = pt.patient_id AND r.loinc_code = pt.loinc_code
  WHERE r.mean_x_month IS NOT NULL),
ds AS (
  SELECT patient_id, loinc_code, CAST(count(*) AS INTEGER) AS observation_count,
         CAST(count(DISTINCT strftime(observation_date, '%Y-%m')) AS INTEGER) AS months_with_data,
         11 AS total_months
  FROM sw GROUP BY ALL),
dsx AS (
  SELECT *,
         CASE WHEN observation_count >= 2 AND months_with_data >= 3 THEN 'DATA_SUFFICIENT'
              WHEN observation_count >= 2 AND months_with_data = 2 THEN 'PARTIALLY_SUFFICIENT'
              ELSE 'DATA_INSUFFICIENT' END AS data_tier,
         round(months_with_data / 11.0 + 1e-12, 4) AS observation_coverage,
         CASE WHEN observation_count >= 2 THEN 'SUFFICIENT' ELSE 'PARTIAL' END AS marker_sufficiency
  FROM ds),
mstat AS (
  SELECT patient_id, loinc_code, avg(mean_x_month) AS mean_x, avg(mean_i_month) AS mean_i,
         var_pop(mean_i_month) AS v, count(*) AS n,
         arg_min(mean_i_month, score_month) AS first_i, arg_max(mean_i_month, score_month) AS last_i
  FROM me GROUP BY ALL),
sev AS (
  SELECT d.patient_id, d.loinc_code, d.data_tier, d.observation_count, d.months_with_data,
         m.mean_x, t.t_value AS threshold_applied,
         CASE WHEN d.data_tier = 'DATA_INSUFFICIENT'
              THEN CASE WHEN m.mean_x IS NOT NULL THEN greatest(0, (m.mean_x - t.t_value) / t.t_value) END
              ELSE m.mean_i END AS mean_i,
         CASE WHEN d.data_tier <> 'DATA_INSUFFICIENT' AND m.n >= 2
              THEN (m.last_i - m.first_i) / (m.n - 1) END AS trajectory_raw,
         {di_variance} AS variance_score
  FROM dsx d
  LEFT JOIN mstat m ON d.patient_id = m.patient_id AND d.loinc_code = m.loinc_code
  LEFT JOIN pt t ON d.patient_id = t.patient_id AND d.loinc_code = t.loinc_code
  WHERE d.loinc_code IN ('8480-6', '4548-4', '18262-6', '39156-5')),
traj AS (
  SELECT *,
         CASE WHEN trajectory_raw IS NULL THEN
                CASE WHEN data_tier <> 'DATA_INSUFFICIENT' THEN {missing_trend} END
              WHEN data_tier = 'DATA_SUFFICIENT' THEN
                CASE WHEN round(trajectory_raw, 10) > {dead_band} THEN 'WORSENING'
                     WHEN round(trajectory_raw, 10) < -({dead_band}) THEN 'IMPROVING' ELSE 'STABLE' END
              WHEN data_tier = 'PARTIALLY_SUFFICIENT' THEN
                CASE WHEN round(trajectory_raw, 10) > 0 THEN 'WORSENING'
                     WHEN round(trajectory_raw, 10) < 0 THEN 'IMPROVING' ELSE 'STABLE' END
         END AS trajectory
  FROM sev),
sysf AS (
  SELECT patient_id,
         coalesce(CASE max(CASE trajectory WHEN 'WORSENING' THEN 3 WHEN 'IMPROVING' THEN 2 WHEN 'STABLE' THEN 1 END)
                    WHEN 3 THEN 'WORSENING' WHEN 2 THEN 'IMPROVING' WHEN 1 THEN 'STABLE' END,
                  'DATA_INSUFFICIENT') AS system_trajectory,
         CASE WHEN bool_or(coalesce(round(variance_score, 10) > 0.001, false)) THEN 'UNSTABLE' ELSE 'STABLE' END
           AS system_variance
  FROM traj
  WHERE loinc_code IN ('8480-6', '4548-4', '18262-6')
    AND data_tier IN ('DATA_SUFFICIENT', 'PARTIALLY_SUFFICIENT')
  GROUP BY patient_id),
marker_scores AS (
  SELECT t.patient_id, t.loinc_code,
         CASE t.loinc_code WHEN '8480-6' THEN 'Systolic BP' WHEN '4548-4' THEN 'HbA1c'
              WHEN '18262-6' THEN 'LDL Cholesterol' WHEN '39156-5' THEN 'BMI' END AS marker_name,
         t.data_tier, t.observation_count, t.months_with_data, t.mean_x, t.threshold_applied, t.mean_i,
         t.trajectory_raw, t.trajectory, t.variance_score, s.system_trajectory, s.system_variance,
         'NICE_NG136_NG28_NG238_20260406' AS threshold_version
  FROM traj t LEFT JOIN sysf s ON t.patient_id = s.patient_id
  UNION ALL
  SELECT d.patient_id, d.loinc_code, 'eGFR', d.data_tier, d.observation_count, d.months_with_data,
         round(e.mean_raw + 1e-9, 4), NULL, NULL, NULL, NULL, NULL, NULL, NULL, 'NICE_NG203_KDIGO2012'
  FROM dsx d JOIN (SELECT patient_id, avg(value_numeric) AS mean_raw FROM sw WHERE loinc_code = '33914-3'
                   GROUP BY patient_id) e ON d.patient_id = e.patient_id
  WHERE d.loinc_code = '33914-3'),
breaches AS (
  SELECT patient_id, marker_name, mean_x, threshold_applied, mean_i,
         row_number() OVER (PARTITION BY patient_id ORDER BY round(mean_i, 10) DESC, lower(marker_name)) AS pos
  FROM marker_scores WHERE round(mean_i, 10) > 0),
breach_summary AS (
  SELECT s.patient_id, CAST(count(b.patient_id) AS INTEGER) AS breach_count,
         coalesce(string_agg(b.marker_name, ', ' ORDER BY b.pos), 'none') AS breach_markers
  FROM (SELECT DISTINCT patient_id FROM marker_scores) s LEFT JOIN breaches b ON s.patient_id = b.patient_id
  GROUP BY s.patient_id),
worst_marker AS (
  SELECT patient_id, marker_name AS worst_marker_name, mean_x AS worst_marker_value,
         threshold_applied AS worst_marker_threshold,
         round(100 * mean_i + 1e-9, 1) AS worst_marker_deviation_pct
  FROM breaches WHERE pos = 1),
priority_scores AS (
  SELECT c.patient_id, c.cvd_status, b.breach_count, b.breach_markers, w.worst_marker_name,
         w.worst_marker_value, w.worst_marker_threshold, w.worst_marker_deviation_pct,
         c.qof_condition_count AS condition_count,
         c.cvd_status || ' | ' || CAST(b.breach_count AS VARCHAR) || ' (' || b.breach_markers || ') | ' ||
         coalesce(w.worst_marker_name || ':' ||
                  CAST(CAST(round(w.worst_marker_value + 1e-9, 1) AS DECIMAL(18, 1)) AS VARCHAR) || '/' ||
                  CAST(CAST(round(w.worst_marker_threshold + 1e-9, 1) AS DECIMAL(18, 1)) AS VARCHAR) || ' (+' ||
                  CAST(CAST(w.worst_marker_deviation_pct AS DECIMAL(18, 1)) AS VARCHAR) || '%)', 'NO_BREACH') ||
         ' | ' || CAST(c.qof_condition_count AS VARCHAR) AS patient_string,
         '20260418_PS_V4' AS scoring_bundle
  FROM patient_cohort c JOIN breach_summary b ON c.patient_id = b.patient_id
  LEFT JOIN worst_marker w ON c.patient_id = w.patient_id),
temporal_rows AS (
  SELECT * FROM marker_scores
  WHERE loinc_code IN ('8480-6', '4548-4', '18262-6') AND data_tier IN ('DATA_SUFFICIENT', 'PARTIALLY_SUFFICIENT')),
system_trajectory AS (
  SELECT patient_id, state AS system_trajectory,
         string_agg(marker_name, ', ' ORDER BY lower(marker_name)) FILTER (WHERE rk = best) AS trajectory_evidence_markers
  FROM (SELECT patient_id, marker_name,
               CASE trajectory WHEN 'WORSENING' THEN 3 WHEN 'IMPROVING' THEN 2 ELSE 1 END AS rk,
               max(CASE trajectory WHEN 'WORSENING' THEN 3 WHEN 'IMPROVING' THEN 2 ELSE 1 END)
                 OVER (PARTITION BY patient_id) AS best,
               CASE max(CASE trajectory WHEN 'WORSENING' THEN 3 WHEN 'IMPROVING' THEN 2 ELSE 1 END)
                      OVER (PARTITION BY patient_id)
                 WHEN 3 THEN 'WORSENING' WHEN 2 THEN 'IMPROVING' ELSE 'STABLE' END AS state
        FROM temporal_rows WHERE trajectory IS NOT NULL)
  GROUP BY patient_id, state),
system_variance AS (
  SELECT patient_id, CASE WHEN any_over THEN 'UNSTABLE' ELSE 'STABLE' END AS system_variance,
         string_agg(marker_name, ', ' ORDER BY lower(marker_name)) FILTER (WHERE over OR NOT any_over)
           AS variance_evidence_markers
  FROM (SELECT patient_id, marker_name, round(variance_score, 10) > 0.001 AS over,
               bool_or(round(variance_score, 10) > 0.001) OVER (PARTITION BY patient_id) AS any_over
        FROM temporal_rows WHERE variance_score IS NOT NULL)
  GROUP BY patient_id, any_over),
temporal_signals AS (
  SELECT t.patient_id, t.system_trajectory, v.system_variance, t.trajectory_evidence_markers,
         v.variance_evidence_markers,
         (SELECT CAST(count(*) AS INTEGER) FROM temporal_rows r
           WHERE r.patient_id = t.patient_id AND r.data_tier = 'DATA_SUFFICIENT') AS markers_data_sufficient,
         (SELECT CAST(count(*) AS INTEGER) FROM temporal_rows r
           WHERE r.patient_id = t.patient_id AND r.data_tier = 'PARTIALLY_SUFFICIENT') AS markers_partially_sufficient,
         t.system_trajectory || ' (' || t.trajectory_evidence_markers || ') | ' || v.system_variance || ' (' ||
           v.variance_evidence_markers || ')' AS temporal_string,
         '20260418_TEMPORAL_V3' AS scoring_bundle
  FROM system_trajectory t JOIN system_variance v ON t.patient_id = v.patient_id),
marker_tiers AS (
  SELECT patient_id, loinc_code, marker_name, data_tier,
         CASE
           WHEN loinc_code = '18262-6' THEN
             CASE WHEN mean_i IS NULL OR round(mean_i, 10) = 0 THEN 0 WHEN round(mean_i, 10) <= 0.25 THEN 1
                  WHEN round(mean_i, 10) <= 0.50 THEN 2 ELSE 3 END
           WHEN mean_x IS NULL THEN NULL
           WHEN loinc_code = '8480-6' THEN
             CASE WHEN round(mean_x, 10) < 140 THEN 0 WHEN round(mean_x, 10) < 160 THEN 1
                  WHEN round(mean_x, 10) < 180 THEN 2 ELSE 3 END
           WHEN loinc_code = '4548-4' THEN
             CASE WHEN round(mean_x, 10) < 7 THEN 0 WHEN round(mean_x, 10) < 8.5 THEN 1
                  WHEN round(mean_x, 10) < 10 THEN 2 ELSE 3 END
           WHEN loinc_code = '39156-5' THEN
             CASE WHEN round(mean_x, 10) < 25 THEN 0 WHEN round(mean_x, 10) < 30 THEN 1
                  WHEN round(mean_x, 10) < 35 THEN 2 ELSE 3 END
           WHEN loinc_code = '33914-3' AND data_tier <> 'DATA_INSUFFICIENT' THEN
             CASE WHEN round(mean_x, 10) >= 60 THEN 0 WHEN round(mean_x, 10) >= 45 THEN 1
                  WHEN round(mean_x, 10) >= 30 THEN 2 ELSE 3 END
         END AS tier
  FROM marker_scores),
patient_tiers AS (
  SELECT patient_id,
         max(CASE WHEN loinc_code = '8480-6' THEN tier END) AS tier_sbp,
         max(CASE WHEN loinc_code = '4548-4' THEN tier END) AS tier_hba1c,
         max(CASE WHEN loinc_code = '18262-6' THEN tier END) AS tier_ldl,
         max(CASE WHEN loinc_code = '39156-5' THEN tier END) AS tier_bmi,
         max(CASE WHEN loinc_code = '33914-3' THEN tier END) AS tier_egfr,
         CAST(count(tier) AS INTEGER) AS markers_scored_count,
         CAST(count(tier) AS INTEGER) AS marker_count_scored,
         CAST(count(*) - count(tier) AS INTEGER) AS markers_missing_count
  FROM marker_tiers GROUP BY patient_id),
dynamic_band AS (
  SELECT *, greatest(m, 0) + 1 AS dynamic_base_band,
         CASE WHEN coalesce(tier_sbp, -1) = m THEN 'Systolic BP' WHEN coalesce(tier_hba1c, -1) = m THEN 'HbA1c'
              WHEN coalesce(tier_ldl, -1) = m THEN 'LDL Cholesterol' ELSE 'eGFR' END AS dyn_driver
  FROM (SELECT *, greatest(coalesce(tier_sbp, -1), coalesce(tier_hba1c, -1), coalesce(tier_ldl, -1),
                           coalesce(tier_egfr, -1)) AS m
        FROM patient_tiers)),
bmi_floor AS (
  SELECT *, greatest(dynamic_base_band, bmi_floor) AS base_band,
         CASE WHEN bmi_floor > dynamic_base_band THEN 'BMI' ELSE dyn_driver END AS band_driver_marker
  FROM (SELECT *, CASE WHEN tier_bmi = 3 THEN 3 WHEN tier_bmi = 2 THEN 2 ELSE 1 END AS bmi_floor FROM dynamic_band)),
band_adjustment AS (
  SELECT *, CASE WHEN cvd_status = 'RECENT' THEN greatest(capped_band, 2) ELSE capped_band END AS final_band
  FROM (SELECT *, least(interim_band, 4) AS capped_band
        FROM (SELECT b.*, c.cvd_status,
                     CASE WHEN t.system_trajectory = 'WORSENING' THEN 1 ELSE 0 END AS trajectory_adjust,
                     CASE WHEN t.system_variance = 'UNSTABLE' THEN 1 ELSE 0 END AS variance_adjust,
                     b.base_band + (CASE WHEN t.system_trajectory = 'WORSENING' THEN 1 ELSE 0 END)
                       + (CASE WHEN t.system_variance = 'UNSTABLE' THEN 1 ELSE 0 END) AS interim_band
              FROM bmi_floor b LEFT JOIN temporal_signals t ON b.patient_id = t.patient_id
              LEFT JOIN patient_cohort c ON b.patient_id = c.patient_id))),
patient_bands AS (
  SELECT a.patient_id, a.cvd_status, a.tier_sbp, a.tier_hba1c, a.tier_bmi, a.tier_ldl, a.tier_egfr,
         a.dynamic_base_band, a.bmi_floor, a.base_band, a.trajectory_adjust, a.variance_adjust,
         CASE WHEN a.markers_scored_count = 0 THEN NULL ELSE a.final_band END AS final_band,
         a.band_driver_marker,
         CASE WHEN a.markers_scored_count = 0 THEN 'DATA_INSUFFICIENT'
              ELSE coalesce(ms.data_tier, 'DATA_INSUFFICIENT') END AS data_sufficiency_display,
         CASE a.markers_scored_count WHEN 0 THEN 'NO_DATA' WHEN 1 THEN 'SPARSE' WHEN 2 THEN 'PARTIAL'
              ELSE 'ROBUST' END AS status,
         '20260418_BANDS_V6' AS scoring_bundle,
         a.interim_band, a.capped_band
  FROM band_adjustment a
  LEFT JOIN marker_scores ms ON a.patient_id = ms.patient_id AND a.band_driver_marker = ms.marker_name
  WHERE a.patient_id IN (SELECT patient_id FROM priority_scores))
"""


WITH_SCORED = f"WITH {INGEST_CTES.strip()},\n{CLEAN_CTES.strip()},\n{scoring_ctes().strip()}\n"

QUALIFYING_PATIENTS_SQL = WITH_SCORED + "SELECT patient_id FROM qualifying"
ELIGIBLE_PATIENTS_SQL = WITH_SCORED + "SELECT patient_id FROM eligible"
CVD_STATUS_SQL = WITH_SCORED + "SELECT patient_id, cvd_status, cvd_onset_date FROM cvd"
CONDITION_BURDEN_SQL = WITH_SCORED + "SELECT patient_id, qof_condition_count, multimorbidity_flag FROM burden"
PATIENT_COHORT_SQL = WITH_SCORED + "SELECT * FROM patient_cohort"
COHORT_COUNTS_SQL = WITH_SCORED + """
SELECT 'patient_cohort total' AS check_name, count(*) AS n FROM patient_cohort
UNION ALL SELECT 'ESTABLISHED', count(*) FILTER (WHERE cvd_status = 'ESTABLISHED') FROM patient_cohort
UNION ALL SELECT 'RECENT', count(*) FILTER (WHERE cvd_status = 'RECENT') FROM patient_cohort
UNION ALL SELECT 'NONE', count(*) FILTER (WHERE cvd_status = 'NONE') FROM patient_cohort
"""
SCORING_WINDOW_SQL = WITH_SCORED + "SELECT * FROM sw"
PATIENT_THRESHOLDS_SQL = WITH_SCORED + "SELECT patient_id, loinc_code, t_value FROM pt"
MONTHLY_EXCEEDANCE_SQL = WITH_SCORED + "SELECT * FROM me"
DATA_SUFFICIENCY_SQL = WITH_SCORED + (
    "SELECT patient_id, loinc_code, observation_count, months_with_data, total_months, data_tier, "
    "observation_coverage, marker_sufficiency FROM dsx"
)
MARKER_SEVERITY_SQL = WITH_SCORED + "SELECT patient_id, loinc_code, mean_x, threshold_applied, mean_i FROM traj"
MARKER_TRAJECTORY_SQL = WITH_SCORED + "SELECT patient_id, loinc_code, trajectory_raw, trajectory FROM traj"
MARKER_VARIANCE_SQL = WITH_SCORED + "SELECT patient_id, loinc_code, variance_score FROM traj"
EGFR_SUMMARY_SQL = WITH_SCORED + (
    "SELECT patient_id, marker_name, mean_x, data_tier, observation_count, months_with_data, threshold_applied, "
    "mean_i, trajectory, variance_score, threshold_version FROM marker_scores WHERE loinc_code = '33914-3'"
)
MARKER_SYSTEM_FLAGS_SQL = WITH_SCORED + (
    "SELECT patient_id, loinc_code, system_trajectory, system_variance FROM marker_scores "
    "WHERE loinc_code <> '33914-3'"
)
MARKER_SCORES_SQL = WITH_SCORED + "SELECT * FROM marker_scores"
BREACH_SUMMARY_SQL = WITH_SCORED + "SELECT * FROM breach_summary"
WORST_MARKER_SQL = WITH_SCORED + "SELECT * FROM worst_marker"
PRIORITY_SCORES_SQL = WITH_SCORED + "SELECT * FROM priority_scores"
SYSTEM_TRAJECTORY_SQL = WITH_SCORED + "SELECT * FROM system_trajectory"
SYSTEM_VARIANCE_SQL = WITH_SCORED + "SELECT * FROM system_variance"
TEMPORAL_SIGNALS_SQL = WITH_SCORED + "SELECT * FROM temporal_signals"
MARKER_TIERS_SQL = WITH_SCORED + "SELECT patient_id, marker_name, tier FROM marker_tiers"
PATIENT_TIERS_SQL = WITH_SCORED + "SELECT * FROM patient_tiers"
DYNAMIC_BAND_SQL = WITH_SCORED + (
    "SELECT patient_id, dynamic_base_band, dyn_driver AS band_driver_marker FROM dynamic_band"
)
BMI_FLOOR_SQL = WITH_SCORED + (
    "SELECT patient_id, dynamic_base_band, bmi_floor, base_band, band_driver_marker FROM bmi_floor"
)
BAND_ADJUSTMENT_SQL = WITH_SCORED + (
    "SELECT patient_id, base_band, trajectory_adjust, variance_adjust, interim_band, capped_band, final_band "
    "FROM band_adjustment"
)
PATIENT_BANDS_SQL = WITH_SCORED + (
    "SELECT patient_id, cvd_status, tier_sbp, tier_hba1c, tier_bmi, tier_ldl, tier_egfr, dynamic_base_band, "
    "bmi_floor, base_band, trajectory_adjust, variance_adjust, final_band, band_driver_marker, "
    "data_sufficiency_display, status, scoring_bundle FROM patient_bands"
)
