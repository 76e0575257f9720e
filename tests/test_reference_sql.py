"""Every query that has reference SQL returns the same rows on Spark and DuckDB.

Runs over the smallest scale and over the folder of odd rows (nulls,
repeated rows and repeated keys).
"""

from __future__ import annotations

import pytest

from compare import compare, duck
from pulsebands.operators import backtest_sql, clean_sql, fhir_sql, reports_sql, scoring_sql, timeline_sql
from pulsebands.plans import jobs_sql
from pulsebands.streaming import streaming_sql
from pulsebands.plans import queries as Q

SQL_MODULES = (clean_sql, scoring_sql, backtest_sql, reports_sql, fhir_sql, jobs_sql, streaming_sql, timeline_sql)
# Whole jobs rerun every stage and write files; they run once, on the small scale.
JOBS = ("ehr_ingest_clean", "cohort_build", "risk_scoring_run", "holdout_backtest", "drift_check_job",
        "fhir_export_job", "reporting_export_job")


def _pairs():
    out = []
    for module in SQL_MODULES:
        for attr in dir(module):
            if attr.endswith("_SQL") and attr.isupper():
                name = attr[: -len("_SQL")].lower()
                if hasattr(Q, name):
                    out.append((name, getattr(module, attr)))
    return sorted(out)


PAIRS = _pairs()


@pytest.mark.parametrize("name,sql", PAIRS, ids=[n for n, _ in PAIRS])
def test_small_scale(spark, small_folder, name, sql):
    df = getattr(Q, name)(spark, small_folder)
    diffs = compare(df, duck(small_folder), sql)
    assert not diffs, "\n".join(diffs)


@pytest.mark.parametrize("name,sql", [p for p in PAIRS if p[0] not in JOBS], ids=[n for n, _ in PAIRS if n not in JOBS])
def test_odd_rows(spark, odd_folder, name, sql):
    df = getattr(Q, name)(spark, odd_folder)
    diffs = compare(df, duck(odd_folder), sql)
    assert not diffs, "\n".join(diffs)
