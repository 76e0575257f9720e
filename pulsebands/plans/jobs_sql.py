"""Reference SQL (DuckDB dialect) for what the whole jobs return, over the
same CTEs as the per-step reference SQL."""

from __future__ import annotations

from pulsebands.operators import backtest_sql, fhir_sql, reports_sql, scoring_sql
from pulsebands.operators.clean_sql import WITH_CLEANED
from pulsebands.operators.scoring_sql import WITH_SCORED

EHR_INGEST_CLEAN_SQL = WITH_CLEANED + """
SELECT 'patients' AS tbl, count(*) AS n FROM cl_patients
UNION ALL SELECT 'conditions', count(*) FROM cl_conditions
UNION ALL SELECT 'encounters', count(*) FROM cl_encounters
UNION ALL SELECT 'observations', count(*) FROM cl_observations
UNION ALL SELECT 'medications', count(*) FROM cl_medications
"""

COHORT_BUILD_SQL = scoring_sql.COHORT_COUNTS_SQL

RISK_SCORING_RUN_SQL = WITH_SCORED + """
SELECT patient_id, cvd_status, final_band, band_driver_marker, data_sufficiency_display, status FROM patient_bands
"""

HOLDOUT_BACKTEST_SQL = backtest_sql.HOLDOUT_LIFT_SQL

DRIFT_CHECK_JOB_SQL = WITH_SCORED + """
, sizes AS (
  SELECT (SELECT count(*) FROM marker_scores) AS m, (SELECT count(*) FROM priority_scores) AS p,
         (SELECT count(*) FROM patient_bands) AS b, (SELECT count(*) FROM temporal_signals) AS t)
SELECT layer, metric, total_rows, 0 AS drifted_rows, 'PASS' AS result FROM (
  SELECT 'marker_scores' AS layer, unnest(['mean_i', 'data_tier', 'trajectory', 'variance_score']) AS metric, m AS total_rows
  FROM sizes
  UNION ALL SELECT 'priority_scores', unnest(['breach_count', 'worst_marker_name', 'patient_string']), p FROM sizes
  UNION ALL SELECT 'patient_bands', unnest(['final_band', 'band_driver_marker', 'data_sufficiency_display']), b FROM sizes
  UNION ALL SELECT 'temporal_signals', unnest(['system_trajectory', 'system_variance']), t FROM sizes)
"""

FHIR_EXPORT_JOB_SQL = fhir_sql.FHIR_RESOURCE_COUNTS_SQL

REPORTING_EXPORT_JOB_SQL = reports_sql.COHORT_FUNNEL_SQL
