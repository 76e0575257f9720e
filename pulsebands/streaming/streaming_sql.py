"""Reference SQL (DuckDB dialect) for the incremental and streaming readings:
their final state equals the full-load tables."""

from __future__ import annotations

from pulsebands.operators.clean_sql import INGEST_CTES
from pulsebands.operators.scoring_sql import WITH_SCORED

INCREMENTAL_OBSERVATION_MERGE_SQL = f"""WITH {INGEST_CTES.strip()}
SELECT observation_id, patient_id, encounter_id, observation_date, loinc_code, value_numeric, value_categorical,
       observation_type
FROM ing_observations
"""

STREAMING_OBSERVATION_INGEST_SQL = INCREMENTAL_OBSERVATION_MERGE_SQL

STREAMING_MONTHLY_EXCEEDANCE_SQL = WITH_SCORED + """
SELECT patient_id, loinc_code, score_month, mean_x_month, mean_i_month, reading_count FROM me
"""
