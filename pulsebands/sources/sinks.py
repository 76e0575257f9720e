"""Table and report sinks.

Outputs are rebuilt, never appended: a rerun on the same input replaces the
earlier files with identical content. Tables hold many random ids, which
Zstandard packs far tighter than Parquet's default.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

TABLE_COMPRESSION = "zstd"


def write_table(df: DataFrame, path: str, partition_by: list[str] | None = None) -> None:
    writer = df.write.mode("overwrite").option("compression", TABLE_COMPRESSION)
    if partition_by:
        writer = writer.partitionBy(*partition_by)
    writer.parquet(path)


def read_table(spark: SparkSession, path: str) -> DataFrame:
    return spark.read.parquet(path)


def write_csv_report(df: DataFrame, path: str, order_by: list[str] | None = None) -> None:
    """Write a small report as one CSV file with a header.

    Reports are aggregates (a handful of rows per group), so one file is the
    useful shape; the rows are sorted so the file is stable across reruns.
    """
    out = df.orderBy(*order_by) if order_by else df
    out.coalesce(1).write.mode("overwrite").option("header", True).csv(path)
