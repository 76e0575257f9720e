"""Reference SQL (DuckDB dialect) for the readable columns of the FHIR export
queries, over the scoring CTEs. The JSON text itself is checked by parsing it
back in the tests, not here."""

from __future__ import annotations

from pulsebands.operators.scoring_sql import WITH_SCORED

_ROSTER = """
, roster AS (
  SELECT c.patient_id, p.birthdate, p.sex, p.nhs_number_hash, c.cvd_status, b.final_band, b.band_driver_marker,
         ps.patient_string, t.system_trajectory, t.temporal_string
  FROM patient_cohort c JOIN cl_patients p ON c.patient_id = p.patient_id
  LEFT JOIN patient_bands b ON c.patient_id = b.patient_id
  LEFT JOIN priority_scores ps ON c.patient_id = ps.patient_id
  LEFT JOIN temporal_signals t ON c.patient_id = t.patient_id)
"""

_USABLE = """
, usable AS (
  SELECT * FROM cl_observations WHERE value_numeric IS NOT NULL AND value_excluded = 0)
"""

_PARTS = """
, ranked AS (
  SELECT patient_id, row_number() OVER (ORDER BY patient_id) - 1 AS r, count(*) OVER () AS n FROM roster)
, split AS (
  SELECT patient_id,
         CAST(CASE WHEN n // 3 = 0 THEN 3 ELSE least(r // (n // 3) + 1, 3) END AS INTEGER) AS part
  FROM ranked)
"""

_RESOURCES = """
, res_condition AS (
  SELECT c.patient_id FROM cl_conditions c
  WHERE c.patient_id IN (SELECT patient_id FROM roster) AND c.is_active = 1
    AND c.complication_category = 'clinical_active' AND regexp_full_match(c.snomed_code, '[0-9]+'))
, res_bp AS (
  SELECT patient_id FROM (
    SELECT s.patient_id, row_number() OVER (PARTITION BY s.patient_id
             ORDER BY s.observation_date DESC, s.observation_id DESC, d.observation_id DESC) AS rn
    FROM usable s JOIN usable d ON s.patient_id = d.patient_id AND s.encounter_id = d.encounter_id
      AND s.observation_date = d.observation_date
    WHERE s.loinc_code = '8480-6' AND d.loinc_code = '8462-4')
  WHERE rn <= 50 AND patient_id IN (SELECT patient_id FROM roster))
, res_obs AS (
  SELECT patient_id FROM (
    SELECT patient_id, row_number() OVER (PARTITION BY patient_id
             ORDER BY observation_date DESC, observation_id DESC) AS rn
    FROM usable WHERE loinc_code IN ('4548-4', '18262-6', '39156-5', '33914-3'))
  WHERE rn <= 50 AND patient_id IN (SELECT patient_id FROM roster))
, res_med AS (
  SELECT patient_id FROM (
    SELECT patient_id, row_number() OVER (PARTITION BY patient_id ORDER BY start_date DESC, medication_code) AS rn
    FROM cl_medications WHERE is_active = 1)
  WHERE rn <= 10 AND patient_id IN (SELECT patient_id FROM roster))
, res_enc AS (
  SELECT patient_id FROM (
    SELECT patient_id, row_number() OVER (PARTITION BY patient_id ORDER BY encounter_date DESC, encounter_id DESC) AS rn
    FROM cl_encounters)
  WHERE rn <= 5 AND patient_id IN (SELECT patient_id FROM roster))
, all_resources AS (
  SELECT patient_id, 'Patient' AS resource_type FROM roster
  UNION ALL SELECT patient_id, 'RiskAssessment' FROM roster WHERE final_band IS NOT NULL
  UNION ALL SELECT patient_id, 'Condition' FROM res_condition
  UNION ALL SELECT patient_id, 'Observation' FROM res_bp
  UNION ALL SELECT patient_id, 'Observation' FROM res_obs
  UNION ALL SELECT patient_id, 'MedicationRequest' FROM res_med
  UNION ALL SELECT patient_id, 'Encounter' FROM res_enc)
"""

EXPORT_ROSTER_SQL = WITH_SCORED + _ROSTER + """
SELECT patient_id, birthdate, sex, cvd_status, final_band, band_driver_marker, patient_string, system_trajectory,
       temporal_string
FROM roster
"""

FHIR_PATIENT_SQL = WITH_SCORED + _ROSTER + """
SELECT patient_id, patient_id AS resource_id, nhs_number_hash AS identifier_value, true AS active,
       birthdate AS birth_date,
       CASE sex WHEN 'M' THEN 'male' WHEN 'F' THEN 'female' WHEN 'O' THEN 'other' ELSE 'unknown' END AS gender
FROM roster
"""

FHIR_RISK_ASSESSMENT_SQL = WITH_SCORED + _ROSTER + """
SELECT patient_id, 'ra-' || patient_id AS resource_id, final_band,
       CASE final_band WHEN 1 THEN 0.05 WHEN 2 THEN 0.25 WHEN 3 THEN 0.55 WHEN 4 THEN 0.85 END AS probability
FROM roster WHERE final_band IS NOT NULL
"""

FHIR_CONDITION_SQL = WITH_SCORED + _ROSTER + """
SELECT c.patient_id, c.patient_id || '-' || c.snomed_code AS resource_id, c.snomed_code,
       CASE WHEN c.snomed_code IN (SELECT code FROM cohort_codes WHERE code_group = 'qualifying')
            THEN c.icd10_code END AS icd10_code,
       c.onset_date, c.encounter_id,
       CAST(row_number() OVER (PARTITION BY c.patient_id ORDER BY c.onset_date NULLS FIRST, c.snomed_code) AS INTEGER)
         AS seq
FROM cl_conditions c
WHERE c.patient_id IN (SELECT patient_id FROM roster) AND c.is_active = 1
  AND c.complication_category = 'clinical_active' AND regexp_full_match(c.snomed_code, '[0-9]+')
"""

FHIR_REFERENCE_RANGE_SQL = WITH_SCORED + _ROSTER + """
SELECT r.patient_id, t.loinc_code, t.t_value AS high,
       CASE WHEN t.unit = 'mmHg' THEN 'mm[Hg]' ELSE t.unit END AS unit_code,
       t.guideline_source || ' threshold: ' || CAST(t.t_value AS VARCHAR) || ' ' || t.unit AS text
FROM roster r JOIN marker_thresholds t
  ON t.cvd_status = 'ALL'
  OR t.cvd_status = CASE WHEN r.cvd_status IN ('ESTABLISHED', 'RECENT') THEN 'CVD' ELSE 'NONE' END
"""

FHIR_BP_PANEL_SQL = WITH_SCORED + _ROSTER + _USABLE + """
SELECT patient_id, resource_id, observation_date, encounter_id, systolic, diastolic FROM (
  SELECT s.patient_id, 'bp-' || s.observation_id || '-' || d.observation_id AS resource_id, s.observation_date,
         s.encounter_id, round(s.value_numeric + 1e-9, 1) AS systolic, round(d.value_numeric + 1e-9, 1) AS diastolic,
         row_number() OVER (PARTITION BY s.patient_id
                            ORDER BY s.observation_date DESC, s.observation_id DESC, d.observation_id DESC) AS rn
  FROM usable s JOIN usable d ON s.patient_id = d.patient_id AND s.encounter_id = d.encounter_id
    AND s.observation_date = d.observation_date
  WHERE s.loinc_code = '8480-6' AND d.loinc_code = '8462-4')
WHERE rn <= 50 AND patient_id IN (SELECT patient_id FROM roster)
"""

FHIR_OBSERVATION_SQL = WITH_SCORED + _ROSTER + _USABLE + """
SELECT patient_id, observation_id, loinc_code, observation_date, value, category, unit FROM (
  SELECT patient_id, observation_id, loinc_code, observation_date, round(value_numeric + 1e-11, 4) AS value,
         coalesce(category, 'laboratory') AS category, coalesce(units, 'unit') AS unit,
         row_number() OVER (PARTITION BY patient_id ORDER BY observation_date DESC, observation_id DESC) AS rn
  FROM usable WHERE loinc_code IN ('4548-4', '18262-6', '39156-5', '33914-3'))
WHERE rn <= 50 AND patient_id IN (SELECT patient_id FROM roster)
"""

FHIR_MEDICATION_REQUEST_SQL = WITH_SCORED + _ROSTER + """
SELECT patient_id, medication_code, start_date, 'active' AS status, 'order' AS intent FROM (
  SELECT patient_id, medication_code, start_date,
         row_number() OVER (PARTITION BY patient_id ORDER BY start_date DESC NULLS LAST, medication_code) AS rn
  FROM cl_medications WHERE is_active = 1)
WHERE rn <= 10 AND patient_id IN (SELECT patient_id FROM roster)
"""

FHIR_ENCOUNTER_SQL = WITH_SCORED + _ROSTER + """
SELECT patient_id, encounter_id AS resource_id, fhir_status AS status, fhir_class AS class_code,
       encounter_date AS period_start, CASE WHEN encounter_date IS NOT NULL THEN encounter_end END AS period_end,
       CASE WHEN reason_code IS NOT NULL AND reason_description IS NOT NULL THEN reason_code END AS reason_code
FROM (
  SELECT *, row_number() OVER (PARTITION BY patient_id ORDER BY encounter_date DESC NULLS LAST, encounter_id DESC) AS rn
  FROM cl_encounters)
WHERE rn <= 5 AND patient_id IN (SELECT patient_id FROM roster)
"""

BUNDLE_SPLIT_SQL = WITH_SCORED + _ROSTER + _PARTS + "SELECT patient_id, part FROM split"

FHIR_RESOURCE_COUNTS_SQL = WITH_SCORED + _ROSTER + _USABLE + _PARTS + _RESOURCES + """
SELECT s.part, a.resource_type, count(*) AS n
FROM all_resources a JOIN split s ON a.patient_id = s.patient_id
GROUP BY s.part, a.resource_type
"""

MOST_CODED_PATIENTS_SQL = WITH_SCORED + """
SELECT p.patient_id, coalesce(c.n, 0) AS n_coded
FROM cl_patients p
LEFT JOIN (SELECT patient_id, count(*) AS n FROM cl_conditions WHERE icd10_code IS NOT NULL GROUP BY patient_id) c
  ON p.patient_id = c.patient_id
WHERE p.deathdate IS NULL AND p.birthdate IS NOT NULL
ORDER BY n_coded DESC, p.patient_id
LIMIT 2
"""
