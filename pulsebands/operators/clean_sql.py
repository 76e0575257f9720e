"""Reference SQL (DuckDB dialect) for the ingest and cleaning rules.

Written straight from the rules, independently of the Spark code, and run
over the raw extracts registered as views under their table names. Tests run
both and compare results. The CTE blocks are shared by the later layers'
reference SQL.
"""

from __future__ import annotations

# A plain decimal number: optional sign, digits, optional fraction.
PLAIN_NUMBER_RE = r"^[+-]?[0-9]+([.][0-9]+)?$"


def _date(col: str) -> str:
    return f"CASE WHEN trim({col}) <> '' THEN try_cast(substr(trim({col}), 1, 10) AS DATE) END"


def _number(col: str) -> str:
    return f"CASE WHEN regexp_matches(trim({col}), '{PLAIN_NUMBER_RE}') THEN try_cast(trim({col}) AS DOUBLE) END"


INGEST_CTES = f"""
ip_typed AS (
  SELECT Id AS patient_id, substr(sha256(SSN), 1, 16) AS nhs_number_hash,
         {_date('BIRTHDATE')} AS birthdate, {_date('DEATHDATE')} AS deathdate,
         CASE WHEN GENDER = 'F' THEN 'F' ELSE 'M' END AS sex,
         RACE AS race, ETHNICITY AS ethnicity, {_number('INCOME')} AS income,
         CITY AS city, STATE AS state, line_no
  FROM patients),
ip_by_id AS (
  SELECT * FROM ip_typed QUALIFY row_number() OVER (PARTITION BY patient_id ORDER BY line_no) = 1),
ing_patients AS (
  SELECT * FROM ip_by_id QUALIFY row_number() OVER (PARTITION BY nhs_number_hash ORDER BY line_no) = 1),
ing_encounters AS (
  SELECT Id AS encounter_id, PATIENT AS patient_id, {_date('START')} AS encounter_date,
         {_date('STOP')} AS encounter_end, ENCOUNTERCLASS AS encounter_class,
         NULLIF(REASONCODE, '') AS reason_code, NULLIF(REASONDESCRIPTION, '') AS reason_description
  FROM encounters QUALIFY row_number() OVER (PARTITION BY Id ORDER BY line_no) = 1),
io_typed AS (
  SELECT line_no AS observation_id, PATIENT AS patient_id, NULLIF(ENCOUNTER, '') AS encounter_id,
         {_date('DATE')} AS observation_date, CATEGORY AS category, CODE AS loinc_code,
         DESCRIPTION AS description, VALUE AS value,
         {_number('VALUE')} AS value_numeric,
         CASE WHEN NOT regexp_matches(trim(VALUE), '{PLAIN_NUMBER_RE}') THEN trim(VALUE) END AS value_categorical,
         UNITS AS units,
         CASE WHEN regexp_matches(trim(VALUE), '{PLAIN_NUMBER_RE}') THEN 'numeric' ELSE 'text' END AS observation_type
  FROM observations),
ing_observations AS (
  SELECT * FROM io_typed
  WHERE patient_id IS NULL OR encounter_id IS NULL OR loinc_code IS NULL OR observation_date IS NULL
  UNION ALL
  SELECT * FROM io_typed
  WHERE patient_id IS NOT NULL AND encounter_id IS NOT NULL AND loinc_code IS NOT NULL AND observation_date IS NOT NULL
  QUALIFY row_number() OVER (
    PARTITION BY patient_id, encounter_id, loinc_code, observation_date ORDER BY observation_id) = 1),
ing_conditions AS (
  SELECT line_no AS condition_id, PATIENT AS patient_id, NULLIF(ENCOUNTER, '') AS encounter_id,
         CODE AS snomed_code, DESCRIPTION AS snomed_description, DESCRIPTION AS condition_name,
         {_date('START')} AS onset_date, {_date('START')} AS recorded_date, {_date('STOP')} AS resolution_date
  FROM conditions QUALIFY row_number() OVER (PARTITION BY PATIENT, CODE ORDER BY line_no) = 1),
ing_medications AS (
  SELECT NULLIF(PATIENT, '') AS patient_id, NULLIF(ENCOUNTER, '') AS encounter_id,
         NULLIF(CODE, '') AS medication_code, 'RxNorm' AS medication_system,
         NULLIF(DESCRIPTION, '') AS medication_description,
         {_date('START')} AS start_date, {_date('STOP')} AS stop_date,
         NULLIF(REASONCODE, '') AS reason_code, NULLIF(REASONDESCRIPTION, '') AS reason_description,
         CASE WHEN regexp_matches(trim(DISPENSES), '^[+-]?[0-9]+$') THEN try_cast(trim(DISPENSES) AS INTEGER) END AS dispenses,
         {_number('TOTALCOST')} AS total_cost
  FROM medications),
merged_map AS (
  SELECT * FROM code_map
  QUALIFY row_number() OVER (PARTITION BY snomed_code ORDER BY CASE WHEN source = 'base' THEN 0 ELSE 1 END) = 1)
"""

CLEAN_CTES = """
obs_repaired AS (
  SELECT o.observation_id, o.patient_id, o.encounter_id,
         CASE WHEN p.birthdate IS NOT NULL AND o.observation_date + 1 = p.birthdate
              THEN p.birthdate ELSE o.observation_date END AS observation_date,
         CASE WHEN trim(o.category) <> '' THEN o.category END AS category,
         o.loinc_code, o.description, o.value, o.value_numeric, o.value_categorical,
         CASE WHEN trim(o.units) <> '' THEN o.units END AS units, o.observation_type
  FROM ing_observations o JOIN ing_patients p ON o.patient_id = p.patient_id),
cl_observations AS (
  SELECT *,
         CASE WHEN value_numeric IS NOT NULL OR trim(value_categorical) <> '' THEN 'final' ELSE 'unknown' END
           AS observation_status,
         CASE WHEN loinc_code = '18262-6' AND value_numeric >= 0 AND value_numeric < 20 THEN 1
              WHEN loinc_code = '4548-4' AND value_numeric < 2.0 THEN 1
              WHEN loinc_code = '8480-6' AND value_numeric < 50 THEN 1
              ELSE 0 END AS value_excluded
  FROM obs_repaired
  WHERE NOT (loinc_code = '18262-6' AND value_numeric IS NOT NULL AND value_numeric < 0)),
cl_patients AS (
  SELECT p.*,
         CAST(trunc(datediff('day', p.birthdate, DATE '2026-04-06') / 365.25) AS INTEGER) AS age,
         CASE WHEN p.income IS NULL THEN NULL
              WHEN p.income < 15000 THEN 1 WHEN p.income < 20000 THEN 2 WHEN p.income < 25000 THEN 3
              WHEN p.income < 30000 THEN 4 WHEN p.income < 40000 THEN 5 WHEN p.income < 50000 THEN 6
              WHEN p.income < 60000 THEN 7 WHEN p.income < 75000 THEN 8 WHEN p.income < 100000 THEN 9
              ELSE 10 END AS deprivation_decile,
         f.observation_window_start
  FROM ing_patients p
  LEFT JOIN (SELECT patient_id, min(observation_date) AS observation_window_start
             FROM obs_repaired GROUP BY patient_id) f ON p.patient_id = f.patient_id),
cl_encounters AS (
  SELECT encounter_id, patient_id, encounter_date, encounter_end, encounter_class,
         CASE WHEN encounter_end IS NOT NULL THEN 'finished' ELSE 'in-progress' END AS fhir_status,
         CASE WHEN lower(encounter_class) IN ('emergency', 'urgentcare') THEN 'EMER'
              WHEN lower(encounter_class) IN ('inpatient', 'snf') THEN 'IMP'
              WHEN lower(encounter_class) = 'virtual' THEN 'VR'
              WHEN lower(encounter_class) IN ('home', 'hospice') THEN 'HH'
              ELSE 'AMB' END AS fhir_class,
         reason_code, reason_description
  FROM (SELECT encounter_id, patient_id, encounter_date, encounter_end,
               CASE WHEN trim(encounter_class) <> '' THEN encounter_class END AS encounter_class,
               CASE WHEN trim(reason_code) <> '' THEN reason_code END AS reason_code,
               CASE WHEN trim(reason_description) <> '' THEN reason_description END AS reason_description
        FROM ing_encounters WHERE patient_id IN (SELECT patient_id FROM ing_patients))),
enriched_conditions AS (
  SELECT c.*, CASE WHEN c.resolution_date IS NULL THEN 1 ELSE 0 END AS is_active,
         m.icd10_code, m.icd10_desc,
         coalesce(m.snomed_desc_corrected, c.snomed_description) AS snomed_description_corrected
  FROM ing_conditions c LEFT JOIN merged_map m ON c.snomed_code = m.snomed_code
  WHERE c.patient_id IN (SELECT patient_id FROM ing_patients)),
cl_conditions AS (
  SELECT * REPLACE (
           CASE WHEN icd10_code IS NULL AND regexp_matches(snomed_code, '^[A-Z][0-9]{2}[.]') THEN snomed_code
                ELSE icd10_code END AS icd10_code),
         CASE WHEN lower(snomed_description) LIKE '%(person)' OR lower(snomed_description) LIKE '%(procedure)'
                   OR lower(snomed_description) LIKE '%(observable entity)' THEN 'excluded_admin'
              WHEN regexp_matches(snomed_code, '^[A-Z][0-9]{2}') THEN 'excluded_field_error'
              ELSE 'clinical_active' END AS complication_category
  FROM enriched_conditions),
cl_medications AS (
  SELECT patient_id, encounter_id, medication_code, medication_system, medication_description,
         start_date, stop_date, CASE WHEN stop_date IS NULL THEN 1 ELSE 0 END AS is_active,
         CASE WHEN trim(reason_code) <> '' THEN reason_code END AS reason_code,
         CASE WHEN trim(reason_description) <> '' THEN reason_description END AS reason_description,
         dispenses, total_cost
  FROM ing_medications
  WHERE patient_id IN (SELECT patient_id FROM ing_patients)
    AND NOT coalesce(stop_date < start_date, false))
"""

WITH_CLEANED = f"WITH {INGEST_CTES.strip()},\n{CLEAN_CTES.strip()}\n"

INGEST_PATIENTS_SQL = f"WITH {INGEST_CTES.strip()}\nSELECT * FROM ing_patients"
INGEST_ENCOUNTERS_SQL = f"WITH {INGEST_CTES.strip()}\nSELECT * FROM ing_encounters"
INGEST_OBSERVATIONS_SQL = f"WITH {INGEST_CTES.strip()}\nSELECT * FROM ing_observations"
INGEST_CONDITIONS_SQL = f"WITH {INGEST_CTES.strip()}\nSELECT * FROM ing_conditions"
INGEST_MEDICATIONS_SQL = f"WITH {INGEST_CTES.strip()}\nSELECT * FROM ing_medications"
TERMINOLOGY_MERGE_SQL = f"WITH {INGEST_CTES.strip()}\nSELECT * FROM merged_map"

TABLE_ROW_COUNTS_SQL = """
SELECT 'patients' AS tbl, count(*) AS n FROM patients
UNION ALL SELECT 'encounters', count(*) FROM encounters
UNION ALL SELECT 'observations', count(*) FROM observations
UNION ALL SELECT 'conditions', count(*) FROM conditions
UNION ALL SELECT 'medications', count(*) FROM medications
"""

DROP_ORPHANS_SQL = f"""WITH {INGEST_CTES.strip()},
facts AS (
  SELECT 'conditions' AS tbl, patient_id FROM ing_conditions
  UNION ALL SELECT 'encounters', patient_id FROM ing_encounters
  UNION ALL SELECT 'observations', patient_id FROM ing_observations
  UNION ALL SELECT 'medications', patient_id FROM ing_medications)
SELECT tbl,
       count(*) FILTER (WHERE patient_id IN (SELECT patient_id FROM ing_patients)) AS kept,
       count(*) FILTER (WHERE patient_id IS NULL OR patient_id NOT IN (SELECT patient_id FROM ing_patients)) AS dropped
FROM facts GROUP BY tbl
"""

DROP_INVERTED_INTERVALS_SQL = (
    WITH_CLEANED + "SELECT patient_id, medication_code, start_date, stop_date, dispenses, total_cost FROM cl_medications"
)
REPAIR_PREBIRTH_DATES_SQL = WITH_CLEANED + "SELECT observation_id, patient_id, observation_date FROM obs_repaired"
BLANK_TO_NULL_SQL = (
    WITH_CLEANED + "SELECT encounter_id, encounter_class, reason_code, reason_description FROM cl_encounters"
)
ACTIVE_FLAGS_SQL = WITH_CLEANED + "SELECT condition_id, patient_id, snomed_code, is_active FROM cl_conditions"
ENCOUNTER_STATUS_CLASS_SQL = (
    WITH_CLEANED + "SELECT encounter_id, encounter_class, fhir_status, fhir_class FROM cl_encounters"
)
TERMINOLOGY_ENRICH_SQL = WITH_CLEANED + (
    "SELECT condition_id, snomed_code, icd10_code, icd10_desc, snomed_description_corrected FROM enriched_conditions"
)
OBSERVATION_STATUS_SQL = WITH_CLEANED + "SELECT observation_id, observation_status FROM cl_observations"
PATIENT_AGE_DECILE_SQL = WITH_CLEANED + "SELECT patient_id, age, deprivation_decile FROM cl_patients"
FIRST_OBSERVATION_DATE_SQL = WITH_CLEANED + "SELECT patient_id, observation_window_start FROM cl_patients"
PLAUSIBILITY_RULES_SQL = (
    WITH_CLEANED + "SELECT observation_id, loinc_code, value_numeric, value_excluded FROM cl_observations"
)
CONDITION_CATEGORY_SQL = (
    WITH_CLEANED + "SELECT condition_id, snomed_code, complication_category, icd10_code FROM cl_conditions"
)
