"""The operators applied to the tables of a folder, one function of (spark, folder) each."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from pulsebands.llm.compression_rules import quality_rules
from pulsebands.llm.exact_dedup import DigestIndex
from pulsebands.llm.language_id import identify_languages
from pulsebands.llm.line_dedup import drop_repeated_lines
from pulsebands.llm.main_text import extract_main_text
from pulsebands.llm.merge_dropout import decode, encode_with_dropout
from pulsebands.llm.packing import pack, token_pieces
from pulsebands.llm.secret_scan import KINDS, joined, scan_secrets
from pulsebands.llm.sharding import shard_groups
from pulsebands.llm.simhash import near_duplicates
from pulsebands.llm.token_alignment import align_tokens, with_link_scores
from pulsebands.session import run_dir


def _table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{folder}/{name}.parquet")


def exact_duplicates(spark: SparkSession, folder: str) -> DataFrame:
    """Which row stays for each distinct text of the documents."""
    index = DigestIndex(spark, run_dir(spark, "digest-index"))
    return index.add(_table(spark, folder, "documents"), "documents")


def repeated_lines(spark: SparkSession, folder: str) -> DataFrame:
    """How many lines each document loses as repeated, and a digest of what is left."""
    kept = drop_repeated_lines(_table(spark, folder, "documents"))
    return kept.select("doc_id", "n_lines", "n_dropped", F.sha2("text", 256).alias("kept_sha256"))


def document_quality(spark: SparkSession, folder: str) -> DataFrame:
    """Measures of each document and whether the quality rules keep it."""
    return quality_rules(_table(spark, folder, "documents").select("doc_id", "text"))


def near_duplicate_groups(spark: SparkSession, folder: str) -> DataFrame:
    """Fingerprint and near-duplicate group of each document."""
    return near_duplicates(_table(spark, folder, "documents"))


def secrets(spark: SparkSession, folder: str) -> DataFrame:
    """Secrets of each document: counts and a digest for the fixed patterns, and all spans."""
    found = scan_secrets(_table(spark, folder, "documents").select("doc_id", "text"))
    patterns = ("assign", "access", "hex")
    kinds = F.col("secrets.kind")
    counts = [(F.size("secrets") - F.size(F.array_remove(kinds, k))).cast("bigint").alias(f"n_{k}") for k in patterns]
    return found.select(
        "doc_id",
        *counts,
        F.sha2(joined(F.col("secrets"), patterns), 256).alias("base_sha256"),
        joined(F.col("secrets"), KINDS).alias("spans"),
    )


def packed_documents(spark: SparkSession, folder: str) -> DataFrame:
    """The place of each piece of each document in the training sequences."""
    pieces = token_pieces(_table(spark, folder, "documents")).withColumn("ids_crc32", F.crc32("ids")).drop("ids")
    return pack(pieces).select(
        "doc_id", "piece", "start", "length", "ids_crc32", "sequence_id", "offset"
    )


def page_texts(spark: SparkSession, folder: str) -> DataFrame:
    """The main text of each web page."""
    pages = extract_main_text(_table(spark, folder, "pages").select("page_id", "url", "html"))
    return pages.select("page_id", "url", "text", F.char_length("text").cast("bigint").alias("n_chars"))


def page_languages(spark: SparkSession, folder: str) -> DataFrame:
    """The language of each web page; the text model learns from the labelled documents."""
    pages = _table(spark, folder, "pages").select("page_id", "url", "html")
    return identify_languages(pages, _table(spark, folder, "documents").select("text", "lang"))


def piece_encoding(spark: SparkSession, folder: str) -> DataFrame:
    """The piece ids of each document under merge-dropout, and whether they decode to its text."""
    text = F.coalesce("text", F.lit(""))
    documents = _table(spark, folder, "documents").select("doc_id", "text", F.xxhash64(text).alias("before"))
    encoded = encode_with_dropout(documents)
    decoded = decode(encoded.select("doc_id", "before", F.col("ids").alias("piece_ids"), "ids"))
    return decoded.select(
        "doc_id",
        (F.octet_length("piece_ids") / 4).cast("bigint").alias("n_pieces"),
        "piece_ids",
        (F.xxhash64("text") == F.col("before")).alias("lossless"),
    )


def balanced_shards(spark: SparkSession, folder: str) -> DataFrame:
    """The shard of each document when equal texts stay together and 16 shards are about equally large."""
    text = F.coalesce("text", F.lit(""))
    sizes = _table(spark, folder, "documents").select(
        "doc_id",
        (F.octet_length(text) + 1).cast("bigint").alias("size"),
        F.crc32(text).alias("text_crc32"),
        F.xxhash64(text).alias("text_hash"),
    )
    placed = shard_groups(sizes, "text_hash", "size", shards=16)
    return placed.select(
        "doc_id",
        "size",
        "text_crc32",
        F.lit("bytes").alias("law"),
        "shard",
        "slot",
        F.lit(None).cast("int").alias("grown_shard"),
    )


def aligned_tokens(spark: SparkSession, folder: str) -> DataFrame:
    """How the tokens of a byte-pair vocabulary and a piece model meet in each document."""
    groups = F.col("groups")
    aligned = align_tokens(_table(spark, folder, "documents").select("doc_id", "text")).select(
        "doc_id", "n_a", "n_b", "links", F.when(groups == "", "").otherwise(F.sha2(groups, 256)).alias("groups_sha256")
    )
    return with_link_scores(aligned).select(
        "doc_id", "n_a", "n_b", F.col("n_links").alias("n_groups"), "n_links", "n_best", "count_sum", "groups_sha256"
    )
