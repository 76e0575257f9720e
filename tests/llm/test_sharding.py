"""Sharding: capacities, groups kept together, and agreement with a packing item by item."""

from __future__ import annotations

import random
from collections import Counter, defaultdict

import pytest
from pyspark.sql import functions as F

from pulsebands.llm.best_fit import best_fit_decreasing
from pulsebands.llm.sharding import shard_groups, write_shards


def test_runs_of_equal_items_are_placed_like_single_items():
    rng = random.Random(3)
    items = sorted((int(rng.lognormvariate(3, 1)) + 1 for _ in range(800)), reverse=True)
    loads: list[int] = []
    for size in items:
        fits = [k for k, load in enumerate(loads) if load + size <= 150]
        if fits:
            loads[max(fits, key=lambda k: (loads[k], -k))] += size
        else:
            loads.append(size)
    placed = Counter()
    for size, _, n, number in best_fit_decreasing(sorted(Counter(items).items(), reverse=True), 150):
        placed[number] += size * n
    assert [placed[k] for k in range(len(placed))] == loads


@pytest.fixture(scope="module")
def groups(spark):
    rng = random.Random(5)
    rows = [(k, f"g{rng.randrange(300)}", rng.randrange(1, 9000)) for k in range(1500)]
    # One group holds a third of all.
    rows += [(2000 + k, "copies", 4000) for k in range(900)]
    return spark.createDataFrame(rows, "id bigint, `a group` string, bytes bigint").repartition(7)


def check_slots(rows):
    slots = defaultdict(list)
    for r in rows:
        slots[r.shard].append(r.slot)
    assert all(sorted(s) == list(range(len(s))) for s in slots.values())


def test_equal_shards_keep_groups_together(groups):
    rows = shard_groups(groups, "a group", "bytes", shards=8).collect()
    assert len(rows) == 2400 and {r.shard for r in rows} == set(range(8))
    sizes, homes = Counter(), defaultdict(set)
    for r in rows:
        sizes[r.shard] += r.bytes
        homes[r["a group"]].add(r.shard)
    assert max(sizes.values()) < 1.02 * min(sizes.values())
    assert all(len(found) == 1 for g, found in homes.items() if g != "copies")
    # The copies do not fit into one shard; they fill few.
    assert len(homes["copies"]) <= 4
    check_slots(rows)


def test_capacity_is_kept_with_few_shards(spark, groups, tmp_path):
    rows = shard_groups(groups, "a group", "bytes", capacity=200_000).collect()
    sizes = Counter()
    for r in rows:
        sizes[r.shard] += r.bytes
    assert max(sizes.values()) <= 200_000
    assert len(sizes) <= 1.05 * sum(sizes.values()) / 200_000 + 1
    write_shards(groups, str(tmp_path / "shards"), "a group", "bytes", 200_000)
    assert spark.read.parquet(str(tmp_path / "shards")).groupBy("shard").count().count() == len(sizes)


def test_odd_rows(odd_documents, no_documents):
    docs = odd_documents.withColumn("shard", F.lit("x")).withColumn("held", F.lit(1))
    rows = shard_groups(docs, "text", "n_chars", shards=4).collect()
    assert len(rows) == odd_documents.count()
    check_slots(rows)
    assert shard_groups(no_documents, "text", "n_chars", shards=4).count() == 0
    with pytest.raises(ValueError):
        shard_groups(docs, "text", "n_chars")
