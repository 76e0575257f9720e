"""Rows handed to Python at a time."""

from __future__ import annotations

from pyspark.sql import functions as F

from pulsebands.llm.row_batches import map_slices


def test_large_rows_come_in_short_slices(spark):
    rows = spark.range(40, numPartitions=1).select("id", F.repeat(F.lit("x"), 1_000_000).alias("text"))
    sizes = map_slices(rows, ["text"], lambda columns: [[len(columns[0])] * len(columns[0])], "n int").collect()
    assert sorted(r.id for r in sizes) == list(range(40))
    assert max(r.n for r in sizes) <= 8
