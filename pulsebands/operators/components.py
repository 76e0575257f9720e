"""Connected components of a graph of pairs, by repeated joins."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from pulsebands.session import materialize


def connected_components(pairs: DataFrame) -> DataFrame:
    """For each node of ``pairs`` (columns a, b) the smallest node it is connected with: node, component.

    In each round every node takes the smallest label among its neighbours
    and then that label's own label, so labels travel twice as far each time.
    Each round is written, so a lost executor costs one round at most. Labels
    grow with the graph and are joined in every round, so they are never broadcast.
    """
    links = materialize(pairs.select("a", "b").union(pairs.select("b", "a")).distinct(), "links")
    labels = links.groupBy(F.col("a").alias("node")).agg(F.min("b").alias("nearest"))
    labels = materialize(labels.select("node", F.least("node", "nearest").alias("component")), "labels")
    while True:
        lowest = (
            links.join(labels.hint("merge"), F.col("b") == F.col("node"))
            .groupBy(F.col("a").alias("node"))
            .agg(F.min("component").alias("offered"))
        )
        lowest = materialize(
            labels.join(lowest.hint("merge"), "node").select(
                "node", F.col("component").alias("before"), F.least("component", "offered").alias("component")
            ),
            "labels",
        )
        ahead = lowest.select(F.col("node").alias("component"), F.col("component").alias("further"))
        labels = materialize(lowest.join(ahead.hint("merge"), "component").select("node", "before", F.col("further").alias("component")), "labels")
        if labels.where(F.col("component") != F.col("before")).isEmpty():
            return labels.select("node", "component")
