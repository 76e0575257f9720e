"""Exact, line and near-duplicate removal against brute force."""

from __future__ import annotations

import hashlib
import random
import re
from collections import defaultdict

import pytest
from made_up_text import documents_with_copies
from pyspark.sql import functions as F

from pulsebands.llm.exact_dedup import DigestIndex
from pulsebands.llm.line_dedup import LineRuns, drop_repeated_lines
from pulsebands.llm.simhash import linked_fingerprints, near_duplicates
from pulsebands.session import run_dir

LOWER = {c: c + 32 for c in range(65, 91)}


def test_fingerprint_pairs_are_joined_without_a_broadcast(spark):
    prints = spark.range(50).select(F.xxhash64("id").alias("fp"), F.col("id").alias("node"))
    plan = linked_fingerprints(prints, 3)._jdf.queryExecution().executedPlan().toString()
    assert "SortMergeJoin" in plan and "Broadcast" not in plan


def test_exact_copies_against_brute_force(spark):
    rows = documents_with_copies()
    found = DigestIndex(spark, run_dir(spark, "index"), 3).add(spark.createDataFrame(rows, "doc_id bigint, text string"), "b")
    groups = defaultdict(list)
    for doc_id, text in rows:
        groups[re.sub(r"[\x20\x09-\x0D]", "", text)].append((-len(text), doc_id))
    expected = {
        (i, min(g)[1], len(g), i == min(g)[1], hashlib.sha256(key.encode()).hexdigest()) for key, g in groups.items() for _, i in g
    }
    assert {tuple(r) for r in found.collect()} == expected


def test_later_batches_lose_known_texts_and_a_repeated_batch_changes_nothing(spark):
    path = run_dir(spark, "index")
    first = spark.createDataFrame([(5, "a b"), (6, "c")], "doc_id bigint, text string").coalesce(1)
    second = spark.createDataFrame([(1, "ab"), (2, "d")], "doc_id bigint, text string").coalesce(1)
    before = sorted(DigestIndex(spark, path, 2).add(first, "first").collect())
    later = {r.doc_id: (r.keep_id, r.kept) for r in DigestIndex(spark, path, 2).add(second, "second").collect()}
    assert later == {1: (5, False), 2: (2, True)}
    assert sorted(DigestIndex(spark, path, 2).add(first, "first").collect()) == before
    assert DigestIndex(spark, path, 2).rows().count() == 3


def test_repeated_batch_keeps_the_same_texts_in_other_partitions(spark):
    rows = spark.createDataFrame([(None if k % 3 else k, f"text {k % 7}") for k in range(20)], "doc_id bigint, text string")
    path = run_dir(spark, "index")
    for parts in (1, 5, 2):
        found = DigestIndex(spark, path, 2).add(rows.repartition(parts), "only").where("kept").collect()
        assert len({r.text_sha256 for r in found}) == len(found) == 7
    with pytest.raises(ValueError):
        DigestIndex(spark, path, 4)


def _without_repeated_lines(rows):
    def key(line):
        return line.strip(" \t\n\x0b\f\r").translate(LOWER)

    holders = defaultdict(set)
    for doc_id, text in rows:
        for line in text.split("\n"):
            if len(key(line)) >= 20:
                holders[key(line)].add(doc_id)
    gone = {k: max(ids) for k, ids in holders.items() if len(ids) >= 3}
    return {i: "\n".join(line for line in t.split("\n") if gone.get(key(line), i) == i) for i, t in rows}


def test_repeated_lines_against_brute_force(spark):
    rows = documents_with_copies()
    found = drop_repeated_lines(spark.createDataFrame(rows, "doc_id bigint, text string"), batches=6, fanout=2)
    rest = _without_repeated_lines(rows)
    found = found.collect()
    assert {r.doc_id: r.text for r in found} == rest
    assert sum(r.n_dropped for r in found) == sum(t.count("\n") - rest[i].count("\n") for i, t in rows) > 0


def test_runs_are_merged_and_found_again(spark):
    path = run_dir(spark, "runs")
    runs = LineRuns(spark, path, min_documents=2, fanout=2)
    for batch in range(5):
        lines = [(7, 7, batch, 0), (batch, 1, batch, 0)]
        runs.add(spark.createDataFrame(lines, "h1 bigint, h2 bigint, doc_id bigint, text_hash bigint"))
    assert runs.runs == [(0, 3), (4, 4)]
    again = LineRuns.open(spark, path, min_documents=2, fanout=2)
    assert again.runs == runs.runs
    assert [tuple(r) for r in again.repeated().collect()] == [(7, 7, 4)]


def test_no_link_between_fingerprints_is_lost(spark):
    rng = random.Random(4)
    prints = {rng.getrandbits(64) for _ in range(60)}
    for start in list(prints):
        for flips in (1, 2, 3, 4):
            prints.add(start ^ sum(1 << b for b in rng.sample(range(64), flips)))
    numbers = [p - (1 << 64) if p >> 63 else p for p in sorted(prints)]
    table = spark.createDataFrame(list(enumerate(numbers)), "node bigint, fp bigint")
    found = {frozenset(r) for r in linked_fingerprints(table, 3).collect()}
    close = {
        frozenset((a, b)) for a, x in enumerate(numbers) for b, y in enumerate(numbers[:a]) if ((x ^ y) & (1 << 64) - 1).bit_count() <= 3
    }
    assert found == close


def test_near_copies_form_one_group_and_others_stay_alone(spark):
    rows = documents_with_copies()
    found = {r.doc_id: r for r in near_duplicates(spark.createDataFrame(rows, "doc_id bigint, text string")).collect()}
    prints = {i: int(r.fingerprint, 16) for i, r in found.items()}
    group = {i: i for i in prints}
    for _ in prints:  # smallest id spreads one link a round
        group = {i: min(group[j] for j in prints if (prints[i] ^ prints[j]).bit_count() <= 3) for i in prints}
    assert {i: r.component_id for i, r in found.items()} == group
    assert len(set(group.values())) < len(rows)
