"""Gapless numbers within groups of any size."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from pulsebands.session import materialize


def number_within(df: DataFrame, key: str, name: str) -> DataFrame:
    """``df`` with rows numbered from 0 within each value of ``key``.

    Rows are numbered within the partition that they are written in, and each
    partition starts where the ones before it ended. So a value that fills most of
    the table is numbered by many tasks.
    """
    part, row, before = f"{name}_part", f"{name}_row", f"{name}_before"
    rows = materialize(df.withColumn(part, F.spark_partition_id()).withColumn(row, F.monotonically_increasing_id()), name)
    earlier = Window.partitionBy(key).orderBy(part).rowsBetween(Window.unboundedPreceding, -1)
    counts = rows.groupBy(key, part).agg(F.count(F.lit(1)).alias(before))
    starts = counts.withColumn(before, F.coalesce(F.sum(before).over(earlier), F.lit(0)))
    within = F.row_number().over(Window.partitionBy(key, part).orderBy(row)) - 1
    numbered = rows.withColumn(name, within).join(starts, [key, part])
    return numbered.select(*df.columns, (F.col(name) + F.col(before)).alias(name))
