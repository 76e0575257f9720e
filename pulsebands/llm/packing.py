"""Packing of tokenised documents into training sequences of fixed size.

Documents are tokenised and ended by an end id; only those longer than a
sequence are cut, into full pieces after a first one that may be shorter.
The histogram of piece lengths (one count per length) goes to the driver,
where repeat counts of length patterns are fitted to it. Each piece then gets a
place by its rank among the pieces of its length, so no document passes
through the driver and no length, however frequent, through one task.

Defined cases: a null or empty text is a document of the end id alone; repeated
rows are packed each; rows without ``doc_id`` are packed like others; an empty
table gives an empty result. Columns other than doc_id and text are ignored.
"""

from __future__ import annotations

import os

import numpy as np
import tiktoken
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from pulsebands.llm.pattern_packing import Packed, pack_lengths
from pulsebands.llm.row_batches import map_rows
from pulsebands.llm.vocabulary import load_vocabulary, read_ranks
from pulsebands.session import materialize

SEQUENCE_TOKENS = 2048
END_ID = 0

PIECES = "array<struct<piece:int,start:bigint,length:bigint,ids:binary>>"

# Pieces of one length that one task ranks, at most.
RANKED_TOGETHER = 100_000


def cut(text: str | None, words: tiktoken.Encoding, size: int, end_id: int) -> tuple[list[dict]]:
    """The pieces of a document; ids are unsigned 32-bit numbers, lowest byte first."""
    ids = np.array([*words.encode_ordinary(text or ""), end_id], "<u4")
    cuts = [0, *range((len(ids) - 1) % size + 1, len(ids) + 1, size)]
    return (
        [
            {"piece": k, "start": a, "length": b - a, "ids": ids[a:b].tobytes()}
            for k, (a, b) in enumerate(zip(cuts, cuts[1:]))
        ],
    )


def token_pieces(
    documents: DataFrame, vocabulary_path: str | None = None, size: int = SEQUENCE_TOKENS, end_id: int = END_ID
) -> DataFrame:
    """One row per piece: doc_id, piece, start, length and ids."""
    path = vocabulary_path or os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.tiktoken")
    ranks = read_ranks(documents.sparkSession, path)
    rows = documents.select(F.col("doc_id").cast("bigint").alias("doc_id"), "text")
    pieces = map_rows(rows, ["text"], cut, f"pieces {PIECES}", lambda: (load_vocabulary(ranks.value), size, end_id))
    return pieces.select("doc_id", F.inline("pieces"))


def places(packed: Packed) -> list[tuple[int, int, int, int, int]]:
    """For runs of pieces of one length: length, first rank, end rank, first sequence, offset in it."""
    used: dict[int, int] = {}
    sequence, found = 0, []
    for content, repeats in packed:
        offset = 0
        for length in content:
            rank = used.get(length, 0)
            found.append((length, rank, rank + repeats, sequence, offset))
            used[length] = rank + repeats
            offset += length
        sequence += repeats
    return found


def pack(pieces: DataFrame, size: int = SEQUENCE_TOKENS) -> DataFrame:
    """``pieces`` (with a column length) with sequence_id and offset added; sequences have no gaps."""
    spark = pieces.sparkSession
    pieces = materialize(pieces.withColumn("row_", F.monotonically_increasing_id()), "pieces")
    counts = np.zeros(size + 1, np.int64)
    for length, n in pieces.groupBy("length").count().collect():  # at most ``size`` rows
        counts[length] = n

    # Pieces of a length are ranked in groups of limited size, and the groups one after the other.
    together = min(RANKED_TOGETHER, max(1, int(counts.sum()) // 1000))
    groups = spark.createDataFrame(
        [(k, int(-(-n // together))) for k, n in enumerate(counts) if n], "length bigint, groups_ bigint"
    )
    pieces = pieces.join(F.broadcast(groups), "length").withColumn(
        "group_", F.pmod(F.xxhash64("row_"), F.col("groups_"))
    )
    earlier = Window.partitionBy("length").orderBy("group_").rowsBetween(Window.unboundedPreceding, -1)
    before = (
        pieces.groupBy("length", "group_").count()
        .select("length", "group_", F.coalesce(F.sum("count").over(earlier), F.lit(0)).alias("before_"))
    )
    within = F.row_number().over(Window.partitionBy("length", "group_").orderBy("row_"))
    ranked = pieces.withColumn("rank_", within).join(before, ["length", "group_"])
    ranked = ranked.withColumn("rank_", F.col("rank_") + F.col("before_") - 1)

    # A few thousand runs for any number of pieces: their number depends on ``size`` only.
    runs = spark.createDataFrame(
        places(pack_lengths(counts, size)),
        "length_ bigint, first_ bigint, end_ bigint, sequence_ bigint, offset bigint",
    )
    here = (F.col("length") == F.col("length_")) & (F.col("rank_") >= F.col("first_")) & (F.col("rank_") < F.col("end_"))
    placed = ranked.join(F.broadcast(runs), here)
    sequence_id = (F.col("sequence_") + F.col("rank_") - F.col("first_")).alias("sequence_id")
    own = [c for c in pieces.columns if c not in ("row_", "groups_", "group_")]
    return placed.select(*own, sequence_id, "offset")


def packed_sequences(placed: DataFrame) -> DataFrame:
    """The sequences themselves, from placed pieces that still have ids: sequence_id, n_tokens, ids."""
    content = F.sort_array(F.collect_list(F.struct("offset", "ids")))
    return placed.groupBy("sequence_id").agg(F.sum("length").alias("n_tokens"), content.alias("content")).select(
        "sequence_id",
        "n_tokens",
        F.aggregate("content.ids", F.lit(b""), lambda ids, more: F.concat(ids, more)).alias("ids"),
    )
