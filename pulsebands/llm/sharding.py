"""Sharding of rows into as few shards of a fixed capacity as possible, with groups kept together.

Groups sorted by size, largest first, enter the shard with the least remaining
capacity that is enough (best-fit decreasing). The packing needs only how many groups
there are of each size: this histogram goes to the driver, and each group then finds
its shard by its rank among those of its size. Sizes above 4,096 are rounded up
by less than a two-thousandth, so the histogram has some ten thousand rows
for any number of groups, and no shard exceeds its capacity.

A group larger than a shard cannot be kept together: its rows are placed one by one,
which fills as few shards with them as possible. A single row above the capacity gets a
shard of its own.

Defined cases: rows without a group value are one group; a null size counts as
zero, and rows of size zero are placed like those of size one; repeated rows are placed each; an
empty table gives an empty result.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from pulsebands.llm.best_fit import best_fit_decreasing, into_equal_bins
from pulsebands.llm.numbering import number_within
from pulsebands.session import materialize

# Leading bits of a size that the histogram keeps.
SIZE_BITS = 12


def rounded_up(size) -> F.Column:
    """The smallest number of at most SIZE_BITS bits and zeros behind them that is not below ``size``."""
    step = F.pow(F.lit(2), F.greatest(F.length(F.bin(size)) - SIZE_BITS, F.lit(0))).cast("bigint")
    return (F.ceil(size / step) * step).cast("bigint")


def shard_groups(rows: DataFrame, group: str, size: str, shards: int | None = None, capacity: int | None = None) -> DataFrame:
    """``rows`` with shard and slot (gapless from 0 within the shard) added.

    Give either the ``capacity`` of a shard, to get as few shards as possible, or the
    number of ``shards``, to get the smallest capacity that they can do with, so
    that all are about equally full.
    """
    if (shards is None) == (capacity is None):
        raise ValueError("give either shards or capacity")
    spark = rows.sparkSession
    held = materialize(
        rows.select(
            F.col(f"`{group}`").alias("group"),
            F.greatest(F.coalesce(F.col(f"`{size}`").cast("bigint"), F.lit(0)), F.lit(1)).alias("size"),
            F.monotonically_increasing_id().alias("row"),
            F.struct(*[F.col(f"`{c}`") for c in rows.columns]).alias("held"),
        ),
        "rows-to-shard",
    )
    groups = materialize(held.groupBy("group").agg(F.sum("size").alias("size")), "groups-to-shard")
    total = groups.agg(F.sum("size")).first()[0] or 0
    limit = capacity or -(-total // shards)

    # Fewer groups than shards are above this limit, however many rows there are.
    large = groups.where(F.col("size") > limit).select(F.col("group").alias("large"))
    alone = F.col("group").eqNullSafe(F.col("large"))
    held = held.join(F.broadcast(large.withColumn("is_large", F.lit(True))), alone, "left")
    held = held.withColumn("single", F.when(F.col("is_large"), F.col("row")).otherwise(-1))
    items = groups.where(F.col("size") <= limit).select("group", F.lit(-1).cast("bigint").alias("single"), "size")
    items = items.union(held.where("is_large").select("group", "single", "size"))
    ranked = materialize(number_within(items.withColumn("size", rounded_up(F.col("size"))), "size", "rank"), "ranked-groups")

    sizes = sorted(((r["size"], r["count"]) for r in ranked.groupBy("size").count().collect()), reverse=True)
    runs = best_fit_decreasing(sizes, capacity) if capacity else into_equal_bins(sizes, shards)
    runs = spark.createDataFrame(runs, "run_size bigint, first bigint, n bigint, shard int")
    here = (F.col("size") == F.col("run_size")) & (F.col("rank") >= F.col("first")) & (F.col("rank") < F.col("first") + F.col("n"))
    placed = ranked.join(F.broadcast(runs), here).select(F.col("group").alias("of"), F.col("single").alias("of_row"), "shard")

    # Both sides are read from files, so that a group with a third of all rows is split over tasks.
    placed = materialize(placed, "placed-groups")
    own = F.col("group").eqNullSafe(F.col("of")) & (F.col("single") == F.col("of_row"))
    numbered = number_within(held.join(placed, own).select("held", "shard"), "shard", "slot")
    kept = [F.col("held")[c].alias(c) for c in rows.columns if c not in ("shard", "slot")]
    return numbered.select(*kept, "shard", "slot")


def write_shards(rows: DataFrame, path: str, group: str, size: str, capacity: int) -> None:
    """Write ``rows`` as one folder of Parquet for each shard, in the order of their slots."""
    placed = shard_groups(rows, group, size, capacity=capacity)
    placed.repartition("shard").sortWithinPartitions("shard", "slot").write.partitionBy("shard").parquet(path)
