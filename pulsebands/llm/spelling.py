"""Grouping of spelling variants in a vocabulary.

Two words are near if one edit (a code point inserted, deleted or replaced) turns one
into the other. To find such pairs without comparing all words, letters are reduced to a
few symbols. One edit of a word is at most one edit of its reduced form, and over few
symbols a reduced form has only some hundred neighbours. These are all generated and joined
with the reduced vocabulary; the original words are then compared.

A word's form is its near word with the largest count, if that is ``ratio`` times the
word's own; following forms leads to the word's root.

More ``symbols`` mean more generated neighbours and fewer words that share a reduced
form; raise the number for vocabularies of many millions of words.

Defined cases: a null or empty text has no words; null words are ignored; repeated rows
count each; ties between forms go to the smaller word in code-point order; an empty
table gives an empty result.
"""

from __future__ import annotations

import math
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from pulsebands.session import materialize

UPPER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ"

# Words whose neighbourhoods a worker holds at a time.
SLICE_ROWS = 1000


def word_runs(documents: DataFrame, min_chars: int = 6) -> DataFrame:
    """One row for each run of ``min_chars`` Latin letters or more in ``text``: doc_id, word.

    A-Z (and no other letter) turn into lower case.
    """
    pattern = F.lit(f"[A-Za-zÀ-ÿ]{{{min_chars},}}")
    runs = documents.select("doc_id", F.explode(F.regexp_extract_all("text", pattern, F.lit(0))).alias("run"))
    only_ascii = F.octet_length("run") == F.char_length("run")
    lower = F.when(only_ascii, F.lower("run")).otherwise(F.translate("run", UPPER, UPPER.lower()))
    return runs.select("doc_id", lower.alias("word"))


def vocabulary(words: DataFrame, min_chars: int = 6, min_count: int = 5) -> DataFrame:
    """The distinct words of some length that occur often enough: word, n."""
    counts = words.where(F.char_length("word") >= min_chars).groupBy("word").agg(F.count(F.lit(1)).alias("n"))
    return counts.where(F.col("n") >= min_count)


def reduced_keys(words: list[str], symbols: int) -> tuple[np.ndarray, list[np.ndarray]]:
    """A number for the reduced form of each word, and the numbers of all forms within one edit of it, each once.

    Letters become the digits 1 to ``symbols`` of a number of the next higher base (modulo 2^64,
    which matters for very long words only; there it may add pairs for the comparison of words).
    """
    own = np.zeros(len(words), np.uint64)
    around: list[np.ndarray] = [own] * len(words)
    lengths = np.fromiter(map(len, words), np.int64, len(words))
    letters = np.arange(1, symbols + 1, dtype=np.uint64)
    for length in np.unique(lengths).tolist():
        rows = np.flatnonzero(lengths == length)
        points = np.frombuffer("".join(words[k] for k in rows).encode("utf-32-le"), np.uint32).reshape(-1, length)
        digits = (points % symbols + 1).astype(np.uint64)
        # power[i]: the value of a digit with the digits from place i on behind it.
        power = np.cumprod(np.r_[np.uint64(1), np.full(length + 1, symbols + 1, np.uint64)])[::-1]
        before, behind = np.zeros((2, len(rows), length + 1), np.uint64)
        for k in range(length):
            before[:, k + 1] = before[:, k] * np.uint64(symbols + 1) + digits[:, k]
            behind[:, -k - 2] = behind[:, -k - 1] + digits[:, -k - 1] * power[-k - 1]
        own[rows] = behind[:, 0]
        rest = behind[:, 1:]
        deleted = before[:, :-1] * power[2:] + rest
        replaced = (before[:, :-1] * power[1:-1] + rest)[:, :, None] + power[2:, None] * letters
        inserted = (before * power[:-1] + behind)[:, :, None] + power[1:, None] * letters
        # Each form once: of equal neighbours the last is deleted, and a letter is put behind its equals only.
        same = digits[:, :, None] == letters
        keep_deleted = np.ones_like(digits, bool)
        keep_deleted[:, :-1] = digits[:, :-1] != digits[:, 1:]
        keep_inserted = np.ones(inserted.shape, bool)
        keep_inserted[:, :length] = ~same
        found = np.concatenate([a.reshape(len(rows), -1) for a in (behind[:, :1], deleted, replaced, inserted)], axis=1)
        kept = [np.ones((len(rows), 1), bool), keep_deleted, ~same, keep_inserted]
        kept = np.concatenate([a.reshape(len(rows), -1) for a in kept], axis=1)
        for k, numbers, mask in zip(rows, found, kept):
            around[k] = numbers[mask]
    return own, around


def near_words(words: DataFrame, symbols: int = 8) -> DataFrame:
    """All ordered pairs of near words of a vocabulary (word, n): word, near, near_n."""

    def keys(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for start in range(0, batch.num_rows, SLICE_ROWS):
                rows = batch.slice(start, SLICE_ROWS)
                own, around = reduced_keys(rows.column("word").to_pylist(), symbols)
                ends = np.cumsum([0, *map(len, around)], dtype=np.int32)
                around = pa.ListArray.from_arrays(ends, np.concatenate(around).view(np.int64))
                yield pa.RecordBatch.from_arrays([*rows.columns, pa.array(own.view(np.int64)), around], names)

    names = ["id", "word", "n", "key", "around"]
    numbered = words.where("word != ''").select(F.monotonically_increasing_id().alias("id"), "word", "n")
    types = "id bigint, word string, n bigint, key bigint, around array<bigint>"
    keyed = materialize(numbered.mapInArrow(keys, types), "reduced-words")
    # Neighbours travel as two numbers. The vocabulary is small beside them, so they need not be sorted to meet it.
    around = keyed.select("id", F.explode("around").alias("key"))
    reduced = keyed.select("key", F.col("word").alias("near"), F.col("n").alias("near_n")).hint("shuffle_hash")
    candidates = around.join(reduced, "key").join(keyed.select("id", "word"), "id")
    return candidates.where(F.levenshtein("word", "near", 1) == 1).select("word", "near", "near_n")


def spelling_variants(words: DataFrame, ratio: int = 5, symbols: int = 8) -> DataFrame:
    """Form and root of each word of a vocabulary (word, n): word, form, root, n, n_near, form_n."""
    if ratio < 2:
        raise ValueError("ratio must be 2 or more, so that forms cannot lead back to a word")
    words = materialize(words.where("word IS NOT NULL").select("word", F.col("n").cast("bigint").alias("n")), "vocabulary")
    best = F.min(F.struct((-F.col("near_n")).alias("a"), F.col("near").alias("b")))
    near = near_words(words, symbols).groupBy("word").agg(F.count(F.lit(1)).alias("n_near"), best.alias("best"))
    is_form = -F.col("best.a") >= ratio * F.col("n")
    found = words.join(near, "word", "left").select(
        "word",
        F.when(is_form, F.col("best.b")).alias("form"),
        "n",
        F.coalesce("n_near", F.lit(0)).alias("n_near"),
        F.when(is_form, -F.col("best.a")).alias("form_n"),
    )
    found = materialize(found, "forms")
    roots = _roots(found, ratio)
    return found.join(roots, "word", "left").select(
        "word", "form", F.coalesce("root", "word").alias("root"), "n", "n_near", "form_n"
    )


def _roots(found: DataFrame, ratio: int) -> DataFrame:
    """The last form reached from each word that has one. Every round follows twice as many steps.

    Each step multiplies the count by ``ratio``, which bounds the number of steps.
    """
    most = found.agg(F.max("n")).first()[0] or 1
    steps = int(math.log(max(most, 1), ratio)) + 1
    roots = found.where("form IS NOT NULL").select("word", F.col("form").alias("root"))
    for _ in range(steps.bit_length()):
        further = roots.select(F.col("word").alias("root"), F.col("root").alias("further"))
        roots = roots.join(further, "root", "left").select("word", F.coalesce("further", "root").alias("root"))
        roots = materialize(roots, "roots")
    return roots
