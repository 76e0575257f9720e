"""Exact deduplication of documents against a persistent index of digests.

Two texts are equal when they are identical after all ASCII white space is
deleted. The index holds one row per distinct text, in a Parquet table that
is bucketed and sorted by digest, so a new batch is compared with it by a
sort-merge join that never shuffles the index.

Within a batch the row with the most code points stays, then the one with the
smallest ``doc_id``, then the first row read. A text that an earlier batch
brought is already kept there: all its new rows are dropped.

Defined cases: a null text counts as empty; a row without ``doc_id`` takes part
like any other and loses ties against rows that have one; repeated rows
are copies of each other, of which one stays; an empty batch gives an empty
result. Other columns of the input are ignored.
"""

from __future__ import annotations

import hashlib

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from pulsebands.session import materialize

WHITE_SPACE = r"[\x20\x09-\x0D]+"

INDEX_COLUMNS = "digest STRING, keep_id BIGINT, batch STRING"


def text_digest(text) -> F.Column:
    """SHA-256, in lowercase hex, of a text without its white space."""
    return F.sha2(F.regexp_replace(F.coalesce(text, F.lit("")), WHITE_SPACE, ""), 256)


class DigestIndex:
    """The digests of all texts kept so far, stored under ``path``.

    ``path`` must be a folder that the whole cluster shares. ``buckets`` is
    fixed when the index is made; choose it for the size the index will
    reach (a bucket of some 100 MB sorts in memory). Opening the index with another
    number is an error, as texts would be looked for in the wrong buckets.
    """

    def __init__(self, spark: SparkSession, path: str, buckets: int = 32):
        self.spark = spark
        self.buckets = buckets
        self.table = "digest_index_" + hashlib.sha256(path.encode()).hexdigest()[:16]
        self._check_buckets(f"{path.rstrip('/')}/_buckets")
        location = path.replace("'", "\\'")
        spark.sql(
            f"CREATE TABLE IF NOT EXISTS {self.table} ({INDEX_COLUMNS}) USING parquet "
            f"CLUSTERED BY (digest) SORTED BY (digest) INTO {buckets} BUCKETS LOCATION '{location}'"
        )

    def _check_buckets(self, path: str) -> None:
        """Compare the number of buckets with the one stored beside the index, or store it."""
        try:
            stored = self.spark.read.schema("buckets int").parquet(path).first()
        except AnalysisException:
            stored = None
        if stored is None:
            self.spark.range(1).select(F.lit(self.buckets).alias("buckets")).write.mode("overwrite").parquet(path)
        elif stored.buckets != self.buckets:
            raise ValueError(f"the index has {stored.buckets} buckets, not {self.buckets}")

    def rows(self) -> DataFrame:
        return self.spark.table(self.table)

    def add(self, documents: DataFrame, batch: str) -> DataFrame:
        """Deduplicate a batch, append its new texts, and return a decision per row.

        Returns doc_id, keep_id (the row that stays for this text),
        group_size (rows of the batch with this text), kept, and
        text_sha256. Adding the same ``batch`` again changes nothing and
        returns the same decisions, so a job that was stopped can be repeated.
        """
        rows = materialize(
            documents.select(
                F.col("doc_id").cast("bigint").alias("doc_id"),
                F.coalesce(F.char_length("text"), F.lit(0)).alias("n_chars"),
                text_digest(F.col("text")).alias("digest"),
                F.monotonically_increasing_id().alias("row"),
            ),
            "digests",
        )
        # Partial minima leave each task as one row per text, however many copies there are.
        order = F.struct((-F.col("n_chars")).alias("a"), F.col("doc_id").isNull().alias("b"), "doc_id", "row")
        groups = materialize(
            rows.groupBy("digest")
            .agg(F.min(order).alias("best"), F.count(F.lit(1)).alias("group_size"))
            .select(
                "digest", "group_size", F.col("best.doc_id").alias("keep_id"), F.col("best.row").alias("keep_row")
            ),
            "digest-groups",
        )
        fresh = groups.join(self.rows().hint("merge"), "digest", "left_anti")
        (
            fresh.select("digest", "keep_id", F.lit(batch).alias("batch"))
            .repartition(self.buckets, "digest")
            .write.format("parquet").mode("append")
            .bucketBy(self.buckets, "digest").sortBy("digest").saveAsTable(self.table)
        )
        # Row numbers hold for this run only, so the row that stays is always the one found in it.
        own_row = F.when(F.col("batch") == batch, F.col("keep_row"))
        kept = materialize(
            groups.select("digest", "group_size", "keep_row")
            .join(self.rows().hint("merge"), "digest")
            .select("digest", "group_size", "keep_id", own_row.alias("keep_row")),
            "digest-keepers",
        )
        # Both sides are read from files, so a text that fills a third of the batch is split over tasks.
        return rows.join(kept, "digest").select(
            "doc_id",
            "keep_id",
            "group_size",
            F.coalesce(F.col("row") == F.col("keep_row"), F.lit(False)).alias("kept"),
            F.col("digest").alias("text_sha256"),
        )
