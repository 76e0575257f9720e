"""Reference SQL (DuckDB dialect) for the back-test summaries.

The holdout CTEs are the scoring CTEs for the shorter window with the
holdout trend rules, renamed with an ``h_`` prefix where they would clash
with the full-window ones.
"""

from __future__ import annotations

import re

from pulsebands.operators.clean_sql import CLEAN_CTES, INGEST_CTES
from pulsebands.operators.scoring_sql import scoring_ctes

_COHORT_CTES = ("acc", "flags", "qualifying", "eligible", "cvd", "burden", "patient_cohort")


def _holdout_ctes() -> str:
    """Holdout scoring CTEs: every name past the cohort gets an ``h_`` prefix."""
    text = scoring_ctes(window_end="2025-10-06", holdout=True).strip()
    names = re.findall(r"^(\w+) AS \(", text, flags=re.M)
    start = text.index("sw AS (")
    body = text[start:]
    for name in sorted((n for n in names if n not in _COHORT_CTES), key=len, reverse=True):
        body = re.sub(rf"\b{name}\b", f"h_{name}", body)
    return body


BACKTEST_CTES = f"""
{_holdout_ctes()},
outcome_events AS (
  SELECT DISTINCT patient_id, 1 AS had_acute_encounter FROM cl_encounters
  WHERE encounter_class IN ('inpatient', 'emergency')
    AND encounter_date > DATE '2025-10-06' AND encounter_date <= DATE '2026-04-06'),
holdout_signals AS (
  SELECT patient_id, is_worsening, is_unstable, is_worsening + is_unstable AS risk_score,
         CASE WHEN is_worsening = 1 AND is_unstable = 1 THEN 1 ELSE 0 END AS is_worsening_unstable
  FROM (SELECT patient_id,
               max(CASE WHEN trajectory = 'WORSENING' THEN 1 ELSE 0 END) AS is_worsening,
               max(CASE WHEN round(variance_score, 10) > 0.001 THEN 1 ELSE 0 END) AS is_unstable
        FROM h_marker_scores WHERE loinc_code IN ('8480-6', '4548-4', '18262-6') GROUP BY patient_id)),
hs_out AS (
  SELECT s.*, o.patient_id IS NOT NULL AS ev FROM holdout_signals s
  LEFT JOIN outcome_events o ON s.patient_id = o.patient_id),
holdout_contingency AS (
  SELECT CASE WHEN is_worsening_unstable = 1 THEN 'WORSENING_UNSTABLE' ELSE 'OTHER' END AS group_label,
         count(*) AS n, count(*) FILTER (WHERE ev) AS events,
         round(100.0 * count(*) FILTER (WHERE ev) / count(*) + 1e-9, 1) AS event_pct
  FROM hs_out GROUP BY 1),
cohort_out AS (
  SELECT c.patient_id, c.cvd_status, coalesce(s.is_worsening_unstable, 0) AS flagged,
         o.patient_id IS NOT NULL AS ev
  FROM patient_cohort c LEFT JOIN holdout_signals s ON c.patient_id = s.patient_id
  LEFT JOIN outcome_events o ON c.patient_id = o.patient_id),
full_out AS (
  SELECT c.patient_id,
         coalesce(t.system_trajectory = 'WORSENING' AND t.system_variance = 'UNSTABLE', false) AS flagged,
         o.patient_id IS NOT NULL AS ev
  FROM patient_cohort c LEFT JOIN temporal_signals t ON c.patient_id = t.patient_id
  LEFT JOIN outcome_events o ON c.patient_id = o.patient_id)
"""

WITH_BACKTEST = f"WITH {INGEST_CTES.strip()},\n{CLEAN_CTES.strip()},\n{scoring_ctes().strip()},\n{BACKTEST_CTES.strip()}\n"

HOLDOUT_MARKER_SCORES_SQL = WITH_BACKTEST + (
    "SELECT patient_id, loinc_code, marker_name, data_tier, mean_x, mean_i, trajectory, variance_score "
    "FROM h_marker_scores"
)
HOLDOUT_SIGNALS_SQL = WITH_BACKTEST + "SELECT * FROM holdout_signals"
OUTCOME_EVENTS_SQL = WITH_BACKTEST + "SELECT * FROM outcome_events"
HOLDOUT_COUNTS_SQL = WITH_BACKTEST + """
SELECT (SELECT count(*) FROM h_sw) AS n_readings, (SELECT count(*) FROM h_me) AS n_monthly_rows,
       (SELECT count(*) FROM h_marker_scores) AS n_marker_rows, (SELECT count(*) FROM holdout_signals) AS n_patients,
       (SELECT count(*) FROM holdout_signals WHERE is_worsening_unstable = 1) AS n_flagged,
       (SELECT count(*) FROM outcome_events) AS n_outcome_patients
"""
HOLDOUT_PREVALENCE_SQL = WITH_BACKTEST + """
SELECT count(*) AS total_patients, count(*) FILTER (WHERE is_worsening_unstable = 1) AS flagged,
       round(100.0 * count(*) FILTER (WHERE is_worsening_unstable = 1) / NULLIF(count(*), 0) + 1e-9, 2) AS flagged_pct
FROM holdout_signals
"""
HOLDOUT_CONTINGENCY_SQL = WITH_BACKTEST + "SELECT * FROM holdout_contingency"
HOLDOUT_LIFT_SQL = WITH_BACKTEST + """
SELECT f AS flagged_event_rate_pct, o AS other_event_rate_pct, round(f / NULLIF(o, 0) + 1e-9, 2) AS lift
FROM (SELECT 100.0 * count(*) FILTER (WHERE is_worsening_unstable = 1 AND ev)
               / NULLIF(count(*) FILTER (WHERE is_worsening_unstable = 1), 0) AS f,
             100.0 * count(*) FILTER (WHERE is_worsening_unstable = 0 AND ev)
               / NULLIF(count(*) FILTER (WHERE is_worsening_unstable = 0), 0) AS o
      FROM hs_out)
"""
HOLDOUT_COHORT_COMPARISON_SQL = WITH_BACKTEST + """
SELECT CASE WHEN flagged = 1 THEN 'WORSENING + UNSTABLE' ELSE 'All other patients' END AS group_label,
       count(*) AS n, count(*) FILTER (WHERE ev) AS events,
       round(100.0 * count(*) FILTER (WHERE ev) / count(*) + 1e-9, 1) AS event_pct
FROM cohort_out GROUP BY 1
"""
HOLDOUT_VS_FULL_SQL = WITH_BACKTEST + """
SELECT 'T0_window' AS window_label, count(*) AS n, count(*) FILTER (WHERE is_worsening_unstable = 1) AS flagged,
       round(100.0 * count(*) FILTER (WHERE is_worsening_unstable = 1) / NULLIF(count(*), 0) + 1e-9, 1) AS pct
FROM holdout_signals
UNION ALL
SELECT 'full_window', count(*),
       count(*) FILTER (WHERE system_trajectory = 'WORSENING' AND system_variance = 'UNSTABLE'),
       round(100.0 * count(*) FILTER (WHERE system_trajectory = 'WORSENING' AND system_variance = 'UNSTABLE')
             / NULLIF(count(*), 0) + 1e-9, 1)
FROM temporal_signals
"""
HOLDOUT_FLAGGED_PATIENTS_SQL = WITH_BACKTEST + """
SELECT patient_id, cvd_status, CAST(ev AS INTEGER) AS had_outcome FROM cohort_out WHERE flagged = 1
"""
VALIDATION_SUMMARY_SQL = WITH_BACKTEST + """
, g AS (
  SELECT CASE WHEN flagged THEN 'WORSENING + UNSTABLE' ELSE 'All other patients' END AS group_label,
         CASE WHEN flagged THEN 1 ELSE 2 END AS display_order,
         count(*) AS n, count(*) FILTER (WHERE ev) AS events, 100.0 * count(*) FILTER (WHERE ev) / count(*) AS rate
  FROM full_out GROUP BY ALL)
SELECT group_label, n, events, round(rate + 1e-9, 1) AS event_rate_pct,
       CASE WHEN display_order = 1
            THEN round(rate / NULLIF((SELECT rate FROM g WHERE display_order = 2), 0) + 1e-9, 2) END AS lift_ratio,
       display_order
FROM g
"""
