"""The integration job: what a second site's problem list changes in the cohort."""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from pulsebands import config as C
from pulsebands.operators import ingest as I
from pulsebands.plans.pipeline import RiskPipeline
from pulsebands.sources import read_table, write_table
from pulsebands.sources.extracts import read_extract


def merged_conditions(conditions: DataFrame, others: DataFrame) -> DataFrame:
    """Typed conditions of both extracts, as if the lines of ``others`` followed those of ``conditions``.

    ``extract_name`` tells where each comes from. A patient's code keeps its first episode.
    """
    last = conditions.agg(F.max("line_no")).first()[0] or 0
    first_other = others.agg(F.min("line_no")).first()[0] or 0
    following = others.withColumn("line_no", F.col("line_no") - F.lit(first_other) + F.lit(last + 1))
    origin = F.when(F.col("condition_id") > last, "problem_list").otherwise("conditions")
    return I.ingest_conditions(conditions.unionByName(following)).withColumn("extract_name", origin)


def cohort_changes(before: DataFrame, after: DataFrame) -> DataFrame:
    """Patients in only one of two cohorts, or with another cardiovascular status or condition count."""

    def side(cohort: DataFrame, name: str) -> DataFrame:
        return cohort.select(
            "patient_id", F.col("cvd_status").alias(f"cvd_status_{name}"), F.col("qof_condition_count").cast("int").alias(f"condition_count_{name}")
        )

    both = side(before, "before").join(side(after, "after"), "patient_id", "full")
    same = F.col("cvd_status_before").eqNullSafe(F.col("cvd_status_after")) & F.col("condition_count_before").eqNullSafe(F.col("condition_count_after"))
    return both.filter(~same).select("patient_id", "cvd_status_before", "cvd_status_after", "condition_count_before", "condition_count_after")


def second_site_cohort(
    spark: SparkSession, source: str, problem_list: str, out: str, fmt: str = "parquet", cfg: C.RiskConfig = C.DEFAULT
) -> DataFrame:
    """Select the cohort without and with the lines of a second site's ``problem_list``, and return who changes.

    The merged conditions are written under ``out/conditions``; the stored regular cohort is not touched.
    """
    p = RiskPipeline.from_folder(spark, source, cfg, fmt)
    merged = merged_conditions(p.raw("conditions"), read_extract(spark, problem_list, "conditions", fmt))
    write_table(merged, os.path.join(out, "conditions"))
    joint = RiskPipeline.from_folder(spark, source, cfg, fmt)
    joint.__dict__["ingested_conditions"] = read_table(spark, os.path.join(out, "conditions")).drop("extract_name")
    return cohort_changes(p.cohort, joint.cohort)
