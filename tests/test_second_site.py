"""The cohort with a second site's conditions, against the cohort's reference SQL over both extracts."""

from __future__ import annotations

from compare import duck
from pulsebands.operators.scoring_sql import PATIENT_COHORT_SQL
from pulsebands.plans import second_site as SS
from pulsebands.plans.queries import second_site_cohort_job
from pulsebands.sources.extracts import read_extract

BOTH = """
CREATE OR REPLACE VIEW conditions AS
SELECT PATIENT, ENCOUNTER, CODE, DESCRIPTION, START, STOP, line_no FROM read_parquet('{0}/conditions.parquet') UNION ALL
SELECT PATIENT, ENCOUNTER, CODE, DESCRIPTION, START, STOP, line_no + 1000000000 FROM read_parquet('{0}/problem_list.parquet')
"""


def cohort(con) -> dict[str, tuple]:
    rows = con.sql(f"SELECT patient_id, cvd_status, qof_condition_count FROM ({PATIENT_COHORT_SQL})").fetchall()
    return {patient: (status, count) for patient, status, count in rows}


def test_changes_equal_those_of_the_reference(spark, small_folder):
    con = duck(small_folder)
    before = cohort(con)
    con.execute(BOTH.format(small_folder))
    after = cohort(con)
    none = (None, None)
    expected = {p: (before.get(p, none), after.get(p, none)) for p in before.keys() | after.keys() if before.get(p) != after.get(p)}
    found = {
        r.patient_id: ((r.cvd_status_before, r.condition_count_before), (r.cvd_status_after, r.condition_count_after))
        for r in second_site_cohort_job(spark, small_folder).collect()
    }
    assert found == expected and found


def test_first_episode_stays_with_its_extract(spark):
    schema = "PATIENT string, ENCOUNTER string, CODE string, DESCRIPTION string, START string, STOP string, line_no bigint"
    own = spark.createDataFrame([("p", "", "1", "one", "2020-01-01", "2020-02-01", 9)], schema)
    other = spark.createDataFrame([("p", "", "1", "one", "2019-01-01", "", 1), ("p", "", "1 ", "one", "2019-01-01", "", 2)], schema)
    found = SS.merged_conditions(own, other).select("snomed_code", "extract_name", "condition_id").collect()
    assert sorted(map(tuple, found)) == [("1", "conditions", 9), ("1 ", "problem_list", 11)]


def test_an_empty_list_changes_nobody(spark, small_folder, tmp_path):
    read_extract(spark, f"{small_folder}/problem_list.parquet", "conditions").limit(0).write.parquet(f"{tmp_path}/none.parquet")
    assert SS.second_site_cohort(spark, small_folder, f"{tmp_path}/none.parquet", f"{tmp_path}/out").isEmpty()
