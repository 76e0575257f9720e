"""Documents made up for the tests: odd rows, and prose with copies, shared lines and secrets."""

from __future__ import annotations

import os
import sys

import pytest
from pyspark.sql import functions as F

sys.path.insert(0, os.path.dirname(__file__))
from made_up_text import prose

SCHEMA = "doc_id bigint, text string, lang string, source string, n_chars bigint"


def odd_rows() -> list[tuple]:
    long_text = prose(1, 6000)
    return [
        (1, None, None, None, None),
        (2, "", "en", "a", 0),
        (3, " \t\n\r ", "en", "a", 5),
        (4, "one", "en", "a", 3),
        (None, prose(2, 80), "en", "a", 1),
        (None, None, None, None, None),
        (5, long_text, "en", "a", len(long_text)),
        (5, long_text, "en", "a", len(long_text)),
        (6, long_text + " end", "en", "a", 1),
        (7, "x" * 30_000, "en", "a", 30_000),
        (8, prose(3, 90), "en", "b", 1),
        (9, prose(3, 90), "de", "b", 1),
        (10, "Größe ▁ naïve 　 日本語 \U0001f600 " + prose(4, 60), "fr", "c", 1),
    ]


@pytest.fixture(scope="session")
def odd_documents(spark):
    """Nulls in every column, empty and long texts, ties, repeated rows, and columns named like those operators use."""
    df = spark.createDataFrame(odd_rows(), SCHEMA).repartition(3)
    clashing = ("kept", "ids", "length", "fp", "a", "node", "secrets", "n_lines", "row_", "others", "pos", "batch", "a b.c")
    return df.select("*", *[F.lit(k).alias(c) for k, c in enumerate(clashing)])


@pytest.fixture(scope="session")
def no_documents(odd_documents):
    return odd_documents.where("false")
