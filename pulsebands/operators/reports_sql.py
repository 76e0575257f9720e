"""Reference SQL (DuckDB dialect) for the reports, drill-down tables and
banding invariants, over the scoring CTEs."""

from __future__ import annotations

from pulsebands.operators.scoring_sql import WITH_SCORED

_SUMMARY = """
, summary AS (
  SELECT b.patient_id, b.final_band, b.cvd_status, b.band_driver_marker, t.system_trajectory, t.system_variance,
         p.breach_count, p.worst_marker_name, p.patient_string,
         CASE b.data_sufficiency_display WHEN 'DATA_SUFFICIENT' THEN 'BLUE'
              WHEN 'PARTIALLY_SUFFICIENT' THEN 'YELLOW' ELSE 'GREY' END AS sufficiency_colour,
         CASE WHEN t.system_trajectory = 'WORSENING' AND t.system_variance = 'UNSTABLE' THEN 1 ELSE 0 END AS alert
  FROM patient_bands b LEFT JOIN priority_scores p ON b.patient_id = p.patient_id
  LEFT JOIN temporal_signals t ON b.patient_id = t.patient_id)
"""

COHORT_FUNNEL_SQL = WITH_SCORED + """
SELECT 1 AS stage_order, 'Source Patients' AS stage, (SELECT count(*) FROM cl_patients) AS n
UNION ALL SELECT 2, 'Cardiometabolic Cohort', (SELECT count(*) FROM patient_cohort)
UNION ALL SELECT 3, 'Scored', (SELECT count(*) FROM priority_scores)
UNION ALL SELECT 4, 'Temporally Evaluable', (SELECT count(*) FROM temporal_signals)
"""
BAND_MIGRATION_SQL = WITH_SCORED + """
SELECT CASE WHEN bmi_floor > dynamic_base_band THEN 'Elevated by BMI floor (NICE CG189)'
            WHEN interim_band > 4 THEN 'Cap applied — maximum Band 4'
            WHEN trajectory_adjust = 1 OR variance_adjust = 1
              THEN 'Elevated by temporal signal (trajectory/variance)'
            ELSE 'Scored from dynamic markers only' END AS final_adjustment,
       count(*) AS n
FROM patient_bands GROUP BY 1
"""
DRIVER_COMPARISON_SQL = WITH_SCORED + """
SELECT 'Raw Worst Marker' AS comparison, worst_marker_name AS marker, count(*) AS n
FROM priority_scores WHERE worst_marker_name IS NOT NULL GROUP BY 2
UNION ALL
SELECT 'After Floor Rule', band_driver_marker, count(*) FROM patient_bands GROUP BY 2
"""
BAND_DISTRIBUTION_SQL = WITH_SCORED + """
SELECT final_band, count(*) AS n,
       round(100.0 * count(*) / (SELECT count(*) FROM patient_bands WHERE final_band IS NOT NULL) + 1e-9, 1) AS pct
FROM patient_bands WHERE final_band IS NOT NULL GROUP BY final_band
"""
PATIENT_SUMMARY_SQL = WITH_SCORED + _SUMMARY + "SELECT * FROM summary"
MARKER_DETAIL_SQL = WITH_SCORED + """
SELECT patient_id, marker_name, round(mean_i + 1e-9, 4) AS mean_i, replace(data_tier, '_', ' ') AS tier_label,
       trajectory,
       CASE WHEN round(variance_score, 10) > 0.001 THEN 'UNSTABLE' WHEN variance_score IS NOT NULL THEN 'STABLE' END
         AS variance_state
FROM marker_scores
"""
MONTHLY_SERIES_SQL = WITH_SCORED + """
SELECT patient_id, CASE loinc_code WHEN '8480-6' THEN 'SBP' WHEN '4548-4' THEN 'HbA1c' ELSE 'LDL' END AS series,
       score_month, mean_i_month,
       CAST(row_number() OVER (PARTITION BY patient_id, loinc_code ORDER BY score_month) AS INTEGER) AS point_no,
       bool_or(round(mean_i_month, 10) > 0) OVER (PARTITION BY patient_id) AS has_signal
FROM me WHERE loinc_code IN ('8480-6', '4548-4', '18262-6')
"""
PATIENT_SEARCH_SQL = WITH_SCORED + _SUMMARY + """
SELECT patient_id, final_band, cvd_status FROM summary
WHERE contains(lower(patient_id), '0a') ORDER BY patient_id LIMIT 10
"""
RULE_INVARIANTS_SQL = WITH_SCORED + """
, checks AS (
SELECT 'D1' AS test_id, count(*) AS checked,
       count(*) FILTER (WHERE NOT (base_band = bmi_floor AND band_driver_marker = 'BMI')) AS violations
FROM patient_bands WHERE bmi_floor > dynamic_base_band
UNION ALL
SELECT 'D2', count(*), count(*) FILTER (WHERE band_driver_marker = 'BMI')
FROM patient_bands WHERE NOT (bmi_floor > dynamic_base_band)
UNION ALL
SELECT 'D3', count(*), count(*) FILTER (WHERE final_band < 2)
FROM patient_bands WHERE cvd_status = 'RECENT' AND final_band IS NOT NULL
UNION ALL
SELECT 'D4', count(*), count(*) FILTER (WHERE NOT contains(patient_string, 'NO_BREACH'))
FROM priority_scores WHERE breach_count = 0)
SELECT *, CASE WHEN violations = 0 THEN 'PASS' ELSE 'FAIL' END AS result FROM checks
"""
GOLDEN_SNAPSHOT_SQL = WITH_SCORED + """
SELECT patient_id, loinc_code, marker_name, data_tier, trajectory, round(mean_x + 1e-9, 4) AS mean_x,
       threshold_applied, round(mean_i + 1e-10, 6) AS mean_i, round(variance_score + 1e-12, 8) AS variance_score
FROM marker_scores
"""
