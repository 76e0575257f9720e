"""CSV deliveries give the same cleaned tables as Parquet ones."""

from __future__ import annotations

import os
import tempfile

import pytest
from compare import rows_of_spark
from pulsebands.plans.pipeline import RiskPipeline
from pulsebands.sources.extracts import read_extract

EXTRACTS = ("patients", "encounters", "observations", "conditions", "medications")
RULES = ("code_map", "marker_thresholds", "cohort_codes")


def test_csv_extracts_match_parquet(spark, small_folder):
    folder = tempfile.mkdtemp(prefix="csv-extracts-")
    for name in EXTRACTS:
        df = spark.read.parquet(os.path.join(small_folder, f"{name}.parquet"))
        # Reorder the columns: fields are read by header name, not position.
        df.select(*reversed(df.columns)).coalesce(1).write.options(
            header=True, ignoreLeadingWhiteSpace=False, ignoreTrailingWhiteSpace=False
        ).csv(os.path.join(folder, f"{name}.csv"))
    for name in RULES:
        spark.read.parquet(os.path.join(small_folder, f"{name}.parquet")).write.parquet(os.path.join(folder, f"{name}.parquet"))
    from_csv = RiskPipeline.from_folder(spark, folder, fmt="csv")
    from_parquet = RiskPipeline.from_folder(spark, small_folder)
    for table in ("patient_bands", "observations", "medications", "encounters"):
        a, b = getattr(from_csv, table), getattr(from_parquet, table)
        cols = [c for c in b.columns]
        assert rows_of_spark(a, cols) == rows_of_spark(b, cols), table


def test_missing_columns_and_unordered_files_are_errors(spark, small_folder):
    patients = spark.read.parquet(os.path.join(small_folder, "patients.parquet"))
    folder = tempfile.mkdtemp(prefix="strict-extracts-")
    patients.drop("INCOME").write.parquet(os.path.join(folder, "short"))
    with pytest.raises(ValueError, match="patients lacks the columns INCOME"):
        read_extract(spark, os.path.join(folder, "short"), "patients")
    patients.drop("line_no").repartition(2).write.option("header", True).csv(os.path.join(folder, "files"))
    with pytest.raises(ValueError, match="several files and no line_no"):
        read_extract(spark, os.path.join(folder, "files"), "patients", "csv")
