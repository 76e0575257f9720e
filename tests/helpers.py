"""Small hand-built tables for rule tests.

All patients, readings and encounters here are made up for the tests.
"""

from __future__ import annotations

import datetime as dt
import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

from pulsebands import config as C
from pulsebands.plans.pipeline import RiskPipeline

READING_SCHEMA = T.StructType(
    [
        T.StructField("observation_id", T.LongType()),
        T.StructField("patient_id", T.StringType()),
        T.StructField("encounter_id", T.StringType()),
        T.StructField("observation_date", T.DateType()),
        T.StructField("loinc_code", T.StringType()),
        T.StructField("value_numeric", T.DoubleType()),
        T.StructField("value_excluded", T.IntegerType()),
    ]
)
ENCOUNTER_SCHEMA = T.StructType(
    [
        T.StructField("encounter_id", T.StringType()),
        T.StructField("patient_id", T.StringType()),
        T.StructField("encounter_date", T.DateType()),
        T.StructField("encounter_class", T.StringType()),
    ]
)
COHORT_SCHEMA = T.StructType(
    [
        T.StructField("patient_id", T.StringType()),
        T.StructField("cvd_status", T.StringType()),
        T.StructField("qof_condition_count", T.IntegerType()),
    ]
)


def month(i: int, day: int = 15) -> dt.date:
    """The i-th month from 2025-05 (i = 0), on the given day."""
    y, m = divmod(4 + i, 12)
    return dt.date(2025 + y, m + 1, day)


def scored(
    spark: SparkSession,
    rules_folder: str,
    readings: list[tuple],
    cohort: list[tuple],
    encounters: list[tuple] = (),
    cfg: C.RiskConfig = C.DEFAULT,
) -> RiskPipeline:
    """A pipeline over given cleaned readings, encounters and cohort; rule tables from ``rules_folder``.

    ``readings`` rows are (patient, code, value, date[, encounter]); ids follow list order.
    """
    rows = []
    for i, r in enumerate(readings):
        patient, code, value, date = r[:4]
        encounter = r[4] if len(r) > 4 else None
        rows.append((i + 1, patient, encounter, date, code, float(value), 0))
    tables: dict[str, DataFrame] = {
        "observations": spark.createDataFrame(rows, READING_SCHEMA),
        "encounters": spark.createDataFrame(list(encounters), ENCOUNTER_SCHEMA),
        "cohort": spark.createDataFrame([(p, s, 1) for p, s in cohort], COHORT_SCHEMA),
    }
    return RiskPipeline.from_tables(spark, rules_folder, tables, cfg)


def one(df: DataFrame, **where) -> dict:
    rows = [r.asDict() for r in df.collect() if all(r[k] == v for k, v in where.items())]
    assert len(rows) == 1, f"expected one row for {where}, got {len(rows)}"
    return rows[0]


def rules_folder() -> str:
    return os.path.join(os.environ["TEST_DATA_DIR"], "sf0.001")
