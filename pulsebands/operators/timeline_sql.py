"""Reference SQL (DuckDB dialect) for episodes of care, the readings before events and those on a drug."""

from __future__ import annotations

from pulsebands.operators.clean_sql import WITH_CLEANED

CARE_EPISODES_SQL = WITH_CLEANED + """,
spans AS (
  SELECT patient_id, encounter_id, encounter_class, encounter_date AS s,
         greatest(encounter_date, coalesce(encounter_end, encounter_date)) AS e
  FROM cl_encounters WHERE encounter_date IS NOT NULL),
marked AS (
  SELECT *, CASE WHEN s <= max(e) OVER (PARTITION BY patient_id ORDER BY s, e, encounter_id
                                        ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) THEN 0 ELSE 1 END AS opens
  FROM spans),
numbered AS (
  SELECT *, sum(opens) OVER (PARTITION BY patient_id ORDER BY s, e, encounter_id ROWS UNBOUNDED PRECEDING) AS k FROM marked),
episodes AS (
  SELECT patient_id, k, min(s) AS episode_start, max(e) AS episode_end, count(*) AS encounter_count,
         max(CASE WHEN encounter_class IN ('inpatient', 'emergency') THEN 1 ELSE 0 END) AS is_acute
  FROM numbered GROUP BY patient_id, k)
SELECT patient_id, episode_start, episode_end, encounter_count, is_acute,
       CAST(episode_start - lag(episode_end) OVER (PARTITION BY patient_id ORDER BY k) AS INTEGER) AS days_since_previous
FROM episodes
"""

LAST_READING_BEFORE_EVENT_SQL = WITH_CLEANED + """,
events AS (
  SELECT encounter_id, patient_id, encounter_date, loinc_code
  FROM cl_encounters, (VALUES ('8480-6'), ('4548-4'), ('18262-6'), ('39156-5'), ('33914-3')) AS m(loinc_code)
  WHERE encounter_class IN ('inpatient', 'emergency') AND encounter_date IS NOT NULL)
SELECT e.encounter_id, e.loinc_code, e.patient_id, e.encounter_date, o.observation_id, o.observation_date, o.value_numeric,
       CAST(e.encounter_date - o.observation_date AS INTEGER) AS days_before
FROM events e LEFT JOIN cl_observations o
  ON o.patient_id = e.patient_id AND o.loinc_code = e.loinc_code AND o.observation_date < e.encounter_date
 AND o.value_numeric IS NOT NULL AND o.value_excluded = 0
QUALIFY row_number() OVER (PARTITION BY e.encounter_id, e.loinc_code
                           ORDER BY o.observation_date DESC NULLS LAST, o.observation_id DESC) = 1
"""

READINGS_UNDER_MEDICATION_SQL = WITH_CLEANED + """,
readings AS (
  SELECT observation_id, patient_id, loinc_code, observation_date AS day, value_numeric AS v FROM cl_observations
  WHERE loinc_code IN ('8480-6', '4548-4', '18262-6', '39156-5', '33914-3')
    AND value_numeric IS NOT NULL AND value_excluded = 0 AND observation_date IS NOT NULL),
prescribed AS (SELECT * FROM cl_medications WHERE medication_code IS NOT NULL AND start_date IS NOT NULL),
sides AS (
  SELECT d.medication_code, r.*, EXISTS (
           SELECT 1 FROM prescribed m WHERE m.patient_id = r.patient_id AND m.medication_code = d.medication_code
             AND m.start_date <= r.day AND (m.stop_date IS NULL OR m.stop_date >= r.day)) AS is_on
  FROM readings r JOIN (SELECT DISTINCT patient_id, medication_code FROM prescribed) d USING (patient_id))
SELECT medication_code, loinc_code, count(DISTINCT patient_id) AS patient_count,
       count(*) FILTER (is_on) AS n_on, avg(v) FILTER (is_on) AS mean_on,
       count(*) FILTER (NOT is_on) AS n_off, avg(v) FILTER (NOT is_on) AS mean_off
FROM sides GROUP BY ALL
"""
