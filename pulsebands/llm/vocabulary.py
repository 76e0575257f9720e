"""Byte-pair vocabularies from rank files, sent from the driver to the tasks."""

from __future__ import annotations

import base64

import tiktoken
from pyspark import Broadcast
from pyspark.sql import SparkSession

# How this family of vocabularies splits a text before merging.
SPLIT = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""


def read_ranks(spark: SparkSession, path: str) -> Broadcast:
    """The content of a rank file, whose size does not depend on the data."""
    with open(path, "rb") as file:
        return spark.sparkContext.broadcast(file.read())


def load_vocabulary(ranks: bytes) -> tiktoken.Encoding:
    """The vocabulary of a file of lines "base64 token, rank"; special tokens are ordinary text."""
    pairs = (line.split() for line in ranks.splitlines() if line)
    merges = {base64.b64decode(token): int(rank) for token, rank in pairs}
    return tiktoken.Encoding("ranks", pat_str=SPLIT, mergeable_ranks=merges, special_tokens={})
