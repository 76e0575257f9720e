"""Spelling variants against a comparison of all pairs of words."""

from __future__ import annotations

import random

import pytest
from pyspark.sql import functions as F

from pulsebands.llm.spelling import reduced_keys, spelling_variants, vocabulary, word_runs


def one_edit(a: str, b: str) -> bool:
    if len(a) > len(b):
        a, b = b, a
    if len(a) == len(b):
        return sum(x != y for x, y in zip(a, b)) == 1
    return any(a == b[:k] + b[k + 1 :] for k in range(len(b)))


def expected(counts: dict[str, int], ratio: int) -> dict[str, tuple]:
    near = {w: [x for x in counts if one_edit(w, x)] for w in counts}
    forms = {}
    for word, n in counts.items():
        best = min(near[word], key=lambda x: (-counts[x], x), default=None)
        forms[word] = best if best is not None and counts[best] >= ratio * n else None
    found = {}
    for word, n in counts.items():
        root = word
        while forms[root]:
            root = forms[root]
        found[word] = (forms[word], root, n, len(near[word]), counts.get(forms[word]))
    return found


@pytest.mark.parametrize("symbols", [2, 8])
def test_same_as_comparing_all_pairs(spark, symbols):
    rng = random.Random(symbols)
    words = {"".join(rng.choices("abcxyé漢", k=rng.choice((1, 2, 3, 4, 5)))) for _ in range(350)}
    words |= {"a" * k for k in range(20, 45)} | {"a" * 30 + "b" + "a" * 9}
    # Many ties, and chains of forms.
    counts = {word: rng.choice((5, 5, 6, 30, 160, 900, 5000)) for word in words}
    rows = spelling_variants(spark.createDataFrame(list(counts.items()), "word string, n bigint"), symbols=symbols).collect()
    found = {r.word: (r.form, r.root, r.n, r.n_near, r.form_n) for r in rows}
    assert len(rows) == len(counts) and found == expected(counts, 5)


def test_neighbourhoods_hold_every_form_once():
    own, around = reduced_keys(["aab", "b", "cccc"], 3)
    for word, key, numbers in zip(("aab", "b", "cccc"), own, around):
        digits = "".join(str(ord(c) % 3 + 1) for c in word)
        forms = {digits}
        for k in range(len(digits) + 1):
            forms |= {digits[:k] + d + digits[k:] for d in "123"} | {digits[:k] + d + digits[k + 1 :] for d in "123"}
            forms.add(digits[:k] + digits[k + 1 :])
        assert key == int(digits, 4)
        assert sorted(numbers.tolist()) == sorted(int(f or "0", 4) for f in forms)


def test_words_of_texts(spark):
    docs = spark.createDataFrame([(1, "Straße STRASSE x1Éclairs"), (None, "straße\nstraße"), (2, None), (3, "")], "doc_id bigint, text string")
    words = word_runs(docs)
    assert sorted(r.word for r in words.collect()) == ["strasse", "straße", "straße", "straße", "Éclairs"]
    assert [tuple(r) for r in vocabulary(words, 6, 2).collect()] == [("straße", 3)]


def test_odd_rows(odd_documents, no_documents):
    assert spelling_variants(vocabulary(word_runs(odd_documents), 2, 1)).where("root IS NULL").isEmpty()
    assert spelling_variants(vocabulary(word_runs(no_documents))).isEmpty()
    words = odd_documents.select(F.lit(None).cast("string").alias("word"), F.lit(1).alias("n"), "ids")
    assert spelling_variants(words).isEmpty()
    with pytest.raises(ValueError):
        spelling_variants(words, ratio=1)
