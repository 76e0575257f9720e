"""Removal of lines that many documents share.

The documents a line has been seen in are counted in levelled sorted runs of
line hashes. Each batch of documents becomes one run, sorted by hash; when a
level holds ``fanout`` runs they are merged into one run of the next level.
Before a batch adds its run it is merge-anti-joined with the runs there are:
an entry that could change no decision any more is left out.

A line's key is the line without surrounding ASCII white space, A-Z in lower
case. Keys of at least ``min_chars`` code points that at least ``min_documents``
documents hold lose all their lines except in the largest ``doc_id`` holding
them. The other lines stay, joined by line feeds.

Defined cases: a null or empty text is one empty line; repeated rows (same
``doc_id`` and text) are one document and get the same result; documents
without ``doc_id`` count for a line, and lose it if any document with an id
holds it; an empty table gives an empty result. Other columns are kept.
"""

from __future__ import annotations

import re

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from pulsebands.session import materialize, run_dir

ASCII_SPACE = " \t\n\x0b\f\r"
UPPER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ"

KEY = ["h1", "h2"]


def line_key(line) -> F.Column:
    """The line as it is compared: trimmed, with A-Z (and no other letter) in lower case."""
    trimmed = F.btrim(line, F.lit(ASCII_SPACE))
    only_ascii = F.octet_length(trimmed) == F.char_length(trimmed)
    return F.when(only_ascii, F.lower(trimmed)).otherwise(F.translate(trimmed, UPPER, UPPER.lower()))


def split_lines(text) -> F.Column:
    return F.split(F.coalesce(text, F.lit("")), "\n", -1)


def text_hash(text) -> F.Column:
    return F.xxhash64(F.coalesce(text, F.lit("")))


class LineRuns:
    """Counts of documents per line hash, in sorted runs under ``path``.

    A run is a folder ``runs/<first>-<last>`` named for the batches it covers;
    a merged run covers those it was made from, which are then no longer read.
    A run holds h1 and h2 (two 64-bit hashes of the line), n_documents and
    last_doc (the largest doc_id).
    """

    def __init__(self, spark: SparkSession, path: str, min_documents: int = 3, fanout: int = 4):
        self.spark = spark
        self.path = path.rstrip("/")
        self.min_documents = min_documents
        self.fanout = fanout
        self.runs: list[tuple[int, int]] = []

    @classmethod
    def open(cls, spark: SparkSession, path: str, **settings) -> LineRuns:
        """The runs that earlier sessions left under ``path``."""
        found = cls(spark, path, **settings)
        files = spark.read.option("recursiveFileLookup", True).parquet(found.path).inputFiles()
        spans = {tuple(map(int, m.groups())) for f in files if (m := re.search(r"/runs/(\d+)-(\d+)/", f))}
        found.runs = sorted(s for s in spans if not any(a <= s[0] and s[1] <= b and (a, b) != s for a, b in spans))
        return found

    def _folder(self, span: tuple[int, int]) -> str:
        return f"{self.path}/runs/{span[0]:06d}-{span[1]:06d}"

    def _write(self, entries: DataFrame, span: tuple[int, int]) -> None:
        entries.sortWithinPartitions(*KEY).write.mode("overwrite").parquet(self._folder(span))

    def totals(self, spans: list[tuple[int, int]] | None = None) -> DataFrame:
        """One row per line hash over the given runs (all by default)."""
        runs = self.spark.read.parquet(*[self._folder(s) for s in (spans or self.runs)])
        return runs.groupBy(*KEY).agg(
            F.sum("n_documents").alias("n_documents"), F.max("last_doc").alias("last_doc")
        )

    def add(self, lines: DataFrame) -> None:
        """Add a batch: rows of h1, h2, doc_id and text_hash, one per line."""
        entries = (
            lines.select(*KEY, "doc_id", "text_hash").distinct()
            .groupBy(*KEY)
            .agg(F.count(F.lit(1)).alias("n_documents"), F.max("doc_id").alias("last_doc"))
        )
        if self.runs:
            known = self.totals().where(F.col("n_documents") >= self.min_documents)
            known = known.select(F.col("h1").alias("k1"), F.col("h2").alias("k2"), F.col("last_doc").alias("known_last"))
            settled = (
                (F.col("h1") == F.col("k1"))
                & (F.col("h2") == F.col("k2"))
                & (F.col("last_doc").isNull() | (F.col("known_last") >= F.col("last_doc")))
            )
            entries = entries.join(known.hint("merge"), settled, "left_anti")
        number = max((b for _, b in self.runs), default=-1) + 1
        self._write(entries, (number, number))
        self.runs.append((number, number))
        self._compact()

    def _compact(self) -> None:
        """Merge the newest runs while ``fanout`` of them are of one level."""
        level = 1
        while len(tail := self.runs[-self.fanout :]) == self.fanout and all(b - a + 1 == level for a, b in tail):
            span = (tail[0][0], tail[-1][1])
            self._write(self.totals(tail), span)
            self.runs[-self.fanout :] = [span]
            level *= self.fanout

    def repeated(self) -> DataFrame:
        """Line hashes that enough documents hold, with the document that keeps them."""
        return self.totals().where(F.col("n_documents") >= self.min_documents).select(*KEY, "last_doc")


def drop_repeated_lines(
    documents: DataFrame,
    path: str | None = None,
    min_chars: int = 20,
    min_documents: int = 3,
    batches: int = 4,
    fanout: int = 4,
) -> DataFrame:
    """``documents`` with repeated lines removed from text, and n_lines and n_dropped added.

    The runs are written under ``path`` (default: a new folder under the shared
    checkpoint folder). The documents are counted in ``batches`` of about
    equal size, so that one merge step handles a part of them.
    """
    spark = documents.sparkSession
    lines = (
        documents.select("doc_id", text_hash(F.col("text")).alias("text_hash"), F.posexplode(split_lines(F.col("text"))))
        .select("doc_id", "text_hash", "pos", line_key(F.col("col")).alias("key"))
        .where(F.char_length("key") >= min_chars)
        .select(
            "doc_id",
            "text_hash",
            "pos",
            F.xxhash64("key").alias("h1"),
            F.xxhash64(F.lit(1), "key").alias("h2"),
            F.pmod(F.xxhash64("doc_id", "text_hash"), F.lit(batches)).alias("batch"),
        )
    )
    lines = materialize(lines, "line-hashes")
    runs = LineRuns(spark, path or run_dir(spark, "line-runs"), min_documents, fanout)
    for batch in range(batches):
        runs.add(lines.where(F.col("batch") == batch))
    repeated = materialize(runs.repeated(), "repeated-lines")

    dropped = (
        lines.join(repeated, KEY)
        .where(~F.col("doc_id").eqNullSafe(F.col("last_doc")))
        .groupBy(F.col("doc_id").alias("in_doc"), F.col("text_hash").alias("in_text"))
        .agg(F.sort_array(F.collect_set("pos")).alias("dropped_lines"))
    )
    added = ("text", "n_lines", "n_dropped")
    others = [c for c in documents.columns if c not in ("doc_id", *added)]
    # The other columns travel as one, so that their names cannot clash with those used here.
    held = documents.select("doc_id", "text", F.struct(F.lit(0), *[F.col(f"`{c}`") for c in others]).alias("others"))
    same = F.col("doc_id").eqNullSafe(F.col("in_doc")) & (text_hash(F.col("text")) == F.col("in_text"))
    return held.join(dropped, same, "left").select(
        "doc_id",
        *[F.col("others")[c].alias(c) for c in others],
        F.when(F.col("dropped_lines").isNull(), F.coalesce("text", F.lit("")))
        .otherwise(_without_lines(F.col("text"), F.col("dropped_lines")))
        .alias("text"),
        F.size(split_lines(F.col("text"))).cast("bigint").alias("n_lines"),
        F.coalesce(F.size("dropped_lines"), F.lit(0)).cast("bigint").alias("n_dropped"),
    )


def _without_lines(text, dropped) -> F.Column:
    """The text without the lines at the given ascending positions, in time linear in the lines.

    The positions become one flag per line (up to the last dropped one); a
    flagged line turns null, and ``array_join`` skips nulls.
    """
    gaps = F.zip_with(
        F.concat(F.array(F.lit(-1)), dropped),
        dropped,
        lambda before, at: F.when(at.isNull(), F.array().cast("array<boolean>")).otherwise(
            F.concat(F.array_repeat(F.lit(False), at - before - 1), F.array(F.lit(True)))
        ),
    )
    lines = F.zip_with(split_lines(text), F.flatten(gaps), lambda line, gone: F.when(gone, None).otherwise(line))
    return F.array_join(lines, "\n")
