"""From raw documents to packed training sequences, in five stages.

Each stage takes (spark, docs, folder) and works on all that the one before it
kept; ``run`` writes every stage's result and reads it back, so a lost
executor costs one stage at most. All stages but the last return the
columns of ``documents``, whatever these are; ``doc_id`` and ``text`` are needed.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from pulsebands.llm.compression_rules import quality_rules
from pulsebands.llm.line_dedup import drop_repeated_lines
from pulsebands.llm.packing import pack, token_pieces
from pulsebands.llm.secret_scan import redact_secrets
from pulsebands.llm.simhash import near_duplicates
from pulsebands.session import materialize


def _apart(docs: DataFrame) -> DataFrame:
    """doc_id, text, and all other columns in one, where their names cannot clash with an operator's."""
    others = [F.col(f"`{c}`") for c in docs.columns if c != "text"]
    return docs.select("doc_id", "text", F.struct(*others).alias("others"))


def _together(changed: DataFrame, docs: DataFrame) -> DataFrame:
    """The columns of ``docs`` again, with the changed text and its length."""
    new = {"text": F.col("text"), "n_chars": F.char_length("text").cast("bigint")}
    return changed.select(*[new.get(c, F.col("others")[c]).alias(c) for c in docs.columns])


def keep_good_documents(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Documents that pass the word, line and compression rules, unchanged."""
    rows = docs.select("text", F.struct(*[F.col(f"`{c}`") for c in docs.columns]).alias("document"))
    return quality_rules(rows).where("kept").select("document.*")


def remove_repeated_lines(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Documents without the lines that a later document repeats."""
    return _together(drop_repeated_lines(_apart(docs)), docs)


def keep_one_of_each_group(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Of each near-duplicate group, the document with the smallest id; rows without id all stay."""
    groups = near_duplicates(docs.select("doc_id", "text"))
    copies = groups.where(F.col("doc_id") != F.col("component_id")).select("doc_id")
    return docs.join(copies, "doc_id", "left_anti").select(*[F.col(f"`{c}`") for c in docs.columns])


def hide_secrets(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """All documents, with each secret in the text replaced by its kind in brackets."""
    return _together(redact_secrets(_apart(docs)), docs)


def pack_sequences(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """The token ids of each piece of a document, and its place in the training sequences."""
    return pack(token_pieces(docs))


STAGES = [
    ("quality rules", keep_good_documents),
    ("line dedup", remove_repeated_lines),
    ("near dedup", keep_one_of_each_group),
    ("secret scan", hide_secrets),
    ("packing", pack_sequences),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Apply all stages to the table ``documents`` of a folder."""
    docs = spark.read.parquet(f"{sf_dir}/documents.parquet")
    for name, stage in STAGES:
        docs = materialize(stage(spark, docs, sf_dir), name.replace(" ", "-"))
    return docs
