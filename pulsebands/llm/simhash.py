"""Near-duplicate documents by SimHash fingerprints and pivot distance tables.

A fingerprint has 64 bits; two documents are linked when theirs differ in at
most ``max_bits``. For each distinct fingerprint the Hamming distances to a
number of reference fingerprints (pivots) are computed once. By the triangle
inequality, the distances of a linked pair to any pivot differ by no more than
``max_bits``, so a pair whose largest difference exceeds it is discarded
without a look at its bits; the others are verified.

Pairs are only formed between fingerprints that agree on three of six blocks of
bits. Three differing bits touch three blocks at most, so no link is lost.
Copies share a fingerprint and count once, and one fingerprint has no more than
43,744 others within three bits, so pairs grow with the input and not with its
square.

Defined cases: a null text counts as empty; texts without words have fingerprint
zero and are linked like any other; repeated rows are copies; a row without
``doc_id`` gets the group of the documents with its fingerprint (null if there
are none) and links nothing itself; an empty table gives an empty result.
"""

from __future__ import annotations

from itertools import combinations, repeat

import numpy as np
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from pulsebands.llm.row_batches import map_rows
from pulsebands.operators.components import connected_components
from pulsebands.session import materialize

SEED = 42
N_PIVOTS = 8
BLOCK_BITS = (11, 11, 11, 11, 10, 10)

# Row b: the eight bits of the byte b, lowest first.
BITS_OF_BYTE = np.unpackbits(np.arange(256, dtype=np.uint8)[:, None], axis=1, bitorder="little").astype(np.int64)


def fingerprint(text: str | None, shingle_words: int) -> tuple[int]:
    """The SimHash of a text's word shingles, repeats included, as a signed 64-bit number."""
    words = (text or "").encode().lower().split()  # bytes: A-Z and ASCII white space only
    if not words:
        return (0,)
    joined = b" ".join(words)
    if len(words) <= shingle_words:
        shingles = [joined]
    else:
        ends = np.cumsum([len(w) + 1 for w in words])
        starts = [0, *ends[:-shingle_words].tolist()]
        shingles = [joined[a:b] for a, b in zip(starts, (ends[shingle_words - 1 :] - 1).tolist())]
    hashes = np.fromiter(map(xxhash.xxh64_intdigest, shingles, repeat(SEED)), "<u8", len(shingles))
    by_byte = hashes.view(np.uint8).reshape(-1, 8)
    ones = np.concatenate([np.bincount(by_byte[:, k], minlength=256) @ BITS_OF_BYTE for k in range(8)])
    bits = np.packbits(2 * ones > len(shingles), bitorder="little")
    return (int.from_bytes(bits.tobytes(), "little", signed=True),)


def _signed(number: int) -> int:
    return number - (1 << 64) if number >> 63 else number


def block_masks(max_bits: int) -> list[int]:
    """Masks of the bits that a pair may agree on: all blocks but ``max_bits`` of them."""
    at = np.cumsum((0, *BLOCK_BITS)).tolist()
    blocks = [((1 << size) - 1) << start for size, start in zip(BLOCK_BITS, at)]
    return [_signed(sum(chosen)) for chosen in combinations(blocks, len(blocks) - max_bits)]


def linked_fingerprints(fingerprints: DataFrame, max_bits: int) -> DataFrame:
    """Pairs (a, b) of nodes whose fingerprints differ in at most ``max_bits``; input: fp (distinct), node."""
    pivots = [_signed(xxhash.xxh64_intdigest(f"pivot {k}", SEED)) for k in range(N_PIVOTS)]
    distances = [F.bit_count(F.col("fp").bitwiseXOR(F.lit(p))).cast("tinyint").alias(f"d{k}") for k, p in enumerate(pivots)]
    table = fingerprints.select("node", "fp", *distances)
    blocks = F.array(*[F.struct(F.lit(k).alias("k"), F.col("fp").bitwiseAND(F.lit(m)).alias("bits")) for k, m in enumerate(block_masks(max_bits))])
    keyed = table.select("*", F.explode(blocks).alias("block")).select("*", "block.k", "block.bits").drop("block")
    a, b = keyed.alias("a"), keyed.alias("b")
    near = F.greatest(*[F.abs(F.col(f"a.d{k}") - F.col(f"b.d{k}")) for k in range(N_PIVOTS)]) <= max_bits
    same = F.bit_count(F.col("a.fp").bitwiseXOR(F.col("b.fp"))) <= max_bits
    on = (F.col("a.k") == F.col("b.k")) & (F.col("a.bits") == F.col("b.bits")) & (F.col("a.fp") < F.col("b.fp"))
    # Each fingerprint has become one row per mask, which size estimates leave out: without the hint all rows may be broadcast.
    return a.join(b.hint("merge"), on & near & same).select(F.col("a.node").alias("a"), F.col("b.node").alias("b")).distinct()


def near_duplicates(documents: DataFrame, shingle_words: int = 3, max_bits: int = 3) -> DataFrame:
    """One row per document: doc_id, fingerprint (16 hex digits) and component_id.

    ``component_id`` is the smallest doc_id that can be reached over links,
    the document's own included.
    """
    if not 0 <= max_bits < len(BLOCK_BITS):
        raise ValueError(f"max_bits must be below {len(BLOCK_BITS)}")
    texts = documents.select(F.col("doc_id").cast("bigint").alias("doc_id"), "text")
    prints = materialize(
        map_rows(texts, ["text"], fingerprint, "fp bigint", lambda: (shingle_words,)), "fingerprints"
    )
    distinct = materialize(
        prints.where(F.col("doc_id").isNotNull()).groupBy("fp").agg(F.min("doc_id").alias("node")), "distinct-fingerprints"
    )
    components = connected_components(linked_fingerprints(distinct, max_bits))
    groups = materialize(
        distinct.join(components, "node", "left").select("fp", F.coalesce("component", "node").alias("component_id")),
        "fingerprint-groups",
    )
    # Both sides are read from files, so a fingerprint that many documents share is split over tasks.
    return prints.join(groups, "fp", "left").select(
        "doc_id", F.lower(F.lpad(F.hex("fp"), 16, "0")).alias("fingerprint"), "component_id"
    )
