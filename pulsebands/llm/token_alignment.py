"""Alignment of the tokens that two tokenizers make of the same texts.

Both tokenizers encode a space and the text. The byte offsets where both end a
token cut the text into groups, and the two tokens that end there are linked. The
groups tell how ids of one vocabulary translate into the other.

A document longer than ``chunk_chars`` is cut into ranges that are encoded in different
tasks. Each tokenizer's range starts at the next place where that tokenizer always ends a
token, so the two ranges may differ, and their fragments stay open at the edges
(``token_groups``). Fragments are joined in a tree, some neighbours at a time. A
stretch without any such place, such as a long run of letters, is encoded in one task.

Defined cases: a null or empty text has no tokens, and neither has one whose
tokens do not give back its bytes (the second tokenizer reads U+2581 as a space);
repeated rows and rows without ``doc_id`` get a result each; an empty table gives an
empty result. Other columns are ignored.
"""

from __future__ import annotations

import os
import re

import numpy as np
import sentencepiece
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from pulsebands.llm.row_batches import map_rows
from pulsebands.llm.token_groups import ID_BITS, NO_TOKENS, NOTHING, START, Fragment, GroupWriter
from pulsebands.llm.vocabulary import load_vocabulary, read_ranks
from pulsebands.session import materialize

# Places where a byte-pair vocabulary with split pattern, and a piece model, always end a token.
WORD_END = re.compile(r"(?<=\S)(?=[ \n])")
PIECE_END = re.compile(r"(?<=[^ ])(?= [^ ])")
# Neighbouring fragments that one step of the tree joins.
FAN_IN = 8

FRAGMENT = (
    "left_a:array<bigint>,left_b:array<bigint>,closed:string,links:array<bigint>,right_a:array<bigint>,right_b:array<bigint>"
)
RANGE = "k:int,at_a:bigint,text_a:string,at_b:bigint,text_b:string"


class TokenPair:
    """Both tokenizers, with the bytes of their ids."""

    def __init__(self, ranks: bytes, model: bytes):
        self.words = load_vocabulary(ranks)
        self.pieces = sentencepiece.SentencePieceProcessor(model_proto=model)
        self.size_a = np.array([len(self.words.decode_single_token_bytes(k)) for k in range(self.words.n_vocab)])
        names = [self.pieces.id_to_piece(k) for k in range(self.pieces.get_piece_size())]
        self.bytes_b = [
            bytes([int(name[3:5], 16)]) if self.pieces.is_byte(k) else name.replace("▁", " ").encode() for k, name in enumerate(names)
        ]
        self.size_b = np.array(list(map(len, self.bytes_b)))
        self.writer = GroupWriter(max(len(self.size_a), len(names)))

    def encoded_a(self, text: str, at: int = 0) -> np.ndarray:
        """Tokens of a range that starts at byte ``at``."""
        found = np.array(self.words.encode_ordinary(text), np.int64)
        return at + np.cumsum(self.size_a[found]) << ID_BITS | found

    def encoded_b(self, text: str, at: int = 0) -> np.ndarray | None:
        """Tokens of a range that starts with a space, which the model puts there itself; None if they are not the text."""
        found = self.pieces.encode(text[1:]) if text else []
        if b"".join(map(self.bytes_b.__getitem__, found)) != text.encode():
            return None
        found = np.array(found, np.int64)
        return at + np.cumsum(self.size_b[found]) << ID_BITS | found

    def whole(self, text: str | None) -> tuple:
        """Token numbers, groups and links of a text."""
        if not text or (b := self.encoded_b(" " + text)) is None:
            return 0, 0, "", NO_TOKENS
        a = self.encoded_a(" " + text)
        found = self.writer.fragment(a, b, at_end=True)
        return len(a), len(b), found.closed[:-1], found.links

    def part(self, part: dict) -> tuple:
        """Token numbers and fragment of a range of a long text; no number if the tokens are not the text."""
        a, b = self.encoded_a(part["text_a"], part["at_a"]), self.encoded_b(part["text_b"], part["at_b"])
        found = self.writer.fragment(a, NO_TOKENS if b is None else b)
        if part["k"] == 0:
            found = self.writer.joined(START, found)
        return len(a), None if b is None else len(b), found._asdict()

    def joined(self, parts: list[dict]) -> tuple[dict]:
        """Neighbouring fragments as one."""
        found = NOTHING
        for part in parts:
            arrays = {name: part[name] if name == "closed" or part[name] is None else np.array(part[name], np.int64) for name in Fragment._fields}
            found = self.writer.joined(found, Fragment(**arrays))
        return (found._asdict(),)


def ranges(text: str, chars: int) -> tuple[list[dict]]:
    """The ranges of a text for both tokenizers, each of about ``chars`` characters."""
    text = " " + text
    starts = [0, *range(chars, len(text), chars)]

    def cut(places: re.Pattern) -> list[tuple[int, str]]:
        cuts = [0, *(m.start() if (m := places.search(text, k)) else len(text) for k in starts[1:]), len(text)]
        parts = [text[a:b] for a, b in zip(cuts, cuts[1:])]
        return list(zip(np.cumsum([0, *(len(p.encode()) for p in parts)]).tolist(), parts))

    both = zip(cut(WORD_END), cut(PIECE_END))
    return ([{"k": k, "at_a": a[0], "text_a": a[1], "at_b": b[0], "text_b": b[1]} for k, (a, b) in enumerate(both)],)


def align_tokens(
    documents: DataFrame, ranks_path: str | None = None, model_path: str | None = None, chunk_chars: int = 32_768
) -> DataFrame:
    """doc_id, n_a, n_b, groups and links of each document.

    ``groups`` has the ids of each group as "a1,a2|b1", joined by semicolons; ``links`` has
    a number for each group, the id of a shifted by 32 bits and that of b. The paths of the rank file
    and the piece model default to files in the folder TOKENIZER_DIR.
    """
    spark, folder = documents.sparkSession, os.environ.get("TOKENIZER_DIR", "")
    ranks = read_ranks(spark, ranks_path or os.path.join(folder, "byte_bpe_50k.tiktoken"))
    model = read_ranks(spark, model_path or os.path.join(folder, "piece_bpe_32k.model"))
    setup = lambda: (TokenPair(ranks.value, model.value),)
    rows = documents.select(F.col("doc_id").cast("bigint").alias("doc_id"), "text")
    is_long = F.coalesce(F.char_length("text") > chunk_chars, F.lit(False))
    results = "n_a bigint, n_b bigint, groups string, links array<bigint>"
    short = map_rows(rows.where(~is_long), ["text"], lambda text, pair: pair.whole(text), results, setup)

    long = rows.where(is_long).withColumn("row", F.monotonically_increasing_id())
    parts = map_rows(long, ["text"], lambda text: ranges(text, chunk_chars), f"parts array<struct<{RANGE}>>")
    parts = parts.select("row", "doc_id", F.explode("parts").alias("part")).repartition("row", "part.k")
    parts = parts.select("row", "doc_id", F.col("part.k").alias("k"), "part")
    types = f"n_a bigint, n_b bigint, fragment struct<{FRAGMENT}>"
    parts = materialize(map_rows(parts, ["part"], lambda part, pair: pair.part(part), types, setup), "token-fragments")
    last = parts.agg(F.max("k")).first()[0] or 0
    while last:
        ordered = F.sort_array(F.collect_list(F.struct("k", "fragment")))
        n_b = F.when(F.count("n_b") == F.count(F.lit(1)), F.sum("n_b")).alias("n_b")
        parts = (
            parts.groupBy("row", "doc_id", F.floor(F.col("k") / FAN_IN).alias("next"))
            .agg(F.sum("n_a").alias("n_a"), n_b, ordered.alias("parts"))
            .select("row", "doc_id", F.col("next").alias("k"), "n_a", "n_b", F.col("parts.fragment").alias("parts"))
        )
        parts = map_rows(parts, ["parts"], lambda some, pair: pair.joined(some), f"fragment struct<{FRAGMENT}>", setup)
        parts = materialize(parts, "token-fragments")
        last //= FAN_IN
    closed, same = F.col("fragment.closed"), F.col("n_b").isNotNull()
    joined = parts.select(
        "doc_id",
        F.when(same, F.col("n_a")).otherwise(0).alias("n_a"),
        F.coalesce("n_b", F.lit(0)).alias("n_b"),
        F.when(same, F.substring(closed, F.lit(1), F.char_length(closed) - 1)).otherwise("").alias("groups"),
        F.when(same, F.col("fragment.links")).otherwise(F.array().cast("array<bigint>")).alias("links"),
    )
    return short.union(joined)


def link_counts(aligned: DataFrame) -> DataFrame:
    """How often each pair of ids is linked, and whether that is the most for its id b: link, n, is_best.

    At most one row for each pair of ids in the two vocabularies.
    """
    counts = aligned.select(F.explode("links").alias("link")).groupBy("link").agg(F.count(F.lit(1)).alias("n"))
    of_b = Window.partitionBy(F.col("link").bitwiseAND((1 << 32) - 1))
    return counts.select("link", "n", (F.col("n") == F.max("n").over(of_b)).alias("is_best"))


def with_link_scores(aligned: DataFrame) -> DataFrame:
    """``aligned`` with its links replaced by n_links, n_best (links that are the best of their id b) and count_sum."""
    rows = materialize(aligned.withColumn("row", F.monotonically_increasing_id()), "aligned-tokens")
    counts = materialize(link_counts(rows), "link-counts")
    sums = (
        rows.select("row", F.explode("links").alias("link"))
        .join(counts, "link")
        .groupBy("row")
        .agg(F.count_if("is_best").alias("n_best"), F.sum("n").alias("count_sum"))
    )
    return rows.join(sums, "row", "left").select(
        *[c for c in aligned.columns if c != "links"],
        F.size("links").cast("bigint").alias("n_links"),
        F.coalesce("n_best", F.lit(0)).alias("n_best"),
        F.coalesce("count_sum", F.lit(0)).alias("count_sum"),
    )
