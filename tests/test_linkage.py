"""Linkage of registrations, against a comparison of all pairs; all people and numbers are made up for the test."""

from __future__ import annotations

import itertools
import random

from pulsebands.operators import linkage as K
from pulsebands.plans.linkage import patient_linkage

SCHEMA = "Id string, " + ", ".join(f"{f} string" for f in K.FIELDS) + ", line_no bigint"


def made_up_lines(n: int) -> list[tuple]:
    """Few different values, so that every kind of agreement occurs by chance."""
    rng = random.Random(5)
    ssn = ["999-11-2222", "999-11-2223", "999-11-2X22", " 999-11-2222", "999-11-222", "", "7", "8", "998-00-1234"]
    births = ["1950-01-01", "1950-01-01T00:00:00Z", "1950-01-02", "1961-05-05", " "]
    minor = [["F", "f ", "M"], ["a", "b"], ["x", "y"], ["1", "2", ""], ["Zürich", "ZÜRICH", "Rome"], ["s", "t", "u"]]
    lines = [(f"p{k}", rng.choice(ssn), rng.choice(births), *[rng.choice(m) for m in minor], k) for k in range(n)]
    return lines + [("p3", "999-11-2222", "1950-01-01", *"abcdef", n + 1)]  # delivered again: the first line counts


def brute_force(lines: list[tuple]) -> tuple[dict[str, set[str]], dict[tuple[str, str], int]]:
    people = {}
    for line in lines:
        ssn, birth, *minor = (v.strip(" ").lower() for v in line[1:-1])
        people.setdefault(line[0], (ssn, birth[:10], *minor))
    groups, scores = {p: {p} for p in people}, {}
    for a, b in itertools.combinations(people, 2):
        x, y = people[a], people[b]
        same = [v == w != "" for v, w in zip(x, y)]
        near = len(x[0]) == len(y[0]) and sum(c != d for c, d in zip(x[0], y[0])) == 1
        scores[a, b] = scores[b, a] = 6 * same[0] + 4 * near + 5 * same[1] + sum(same[2:])
        if scores[a, b] >= 11 and groups[a] is not groups[b]:
            groups[a] |= groups[b]
            for p in groups[b]:
                groups[p] = groups[a]
    return groups, scores


def test_same_groups_as_all_pairs(spark, tmp_path):
    lines = made_up_lines(60)
    groups, scores = brute_force(lines)
    found = patient_linkage(spark.createDataFrame(lines, SCHEMA), str(tmp_path)).collect()
    assert {r.patient_id: (r.person_id, r.group_size) for r in found} == {p: (min(g), len(g)) for p, g in groups.items()}
    assert len(found) == 60 and len({r.person_id for r in found}) > 10
    links = spark.read.parquet(f"{tmp_path}/links")
    assert links.columns == ["a", "b", "points"]
    assert all(r.points == scores[r.a, r.b] >= 11 for r in links.collect())


def test_a_value_shared_by_many_gives_few_links(spark, tmp_path):
    lines = [(f"p{k:04}", "999-11-2222", "1950-01-01", *"abcdef", k) for k in range(500)]
    found = patient_linkage(spark.createDataFrame(lines, SCHEMA), str(tmp_path)).collect()
    assert {(r.person_id, r.group_size) for r in found} == {("p0000", 500)}
    assert spark.read.parquet(f"{tmp_path}/links").count() == 499


def test_no_patients(spark, tmp_path):
    assert patient_linkage(spark.createDataFrame([], SCHEMA), str(tmp_path)).count() == 0


def test_only_ids_are_shuffled_under_the_keys(spark):
    links = K.links(K.registrations(spark.createDataFrame(made_up_lines(5), SCHEMA)))
    nodes = [links._jdf.queryExecution().executedPlan().initialPlan()]
    for node in nodes:
        nodes += [node.children().apply(k) for k in range(node.children().size())]
    by_key = [node.output().toString() for node in nodes if "hashpartitioning(key#" in node.simpleString(1000)]
    assert by_key and not any("SSN" in columns or "first#" in columns for columns in by_key)
