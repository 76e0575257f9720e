"""Licences of files, from their own statements or the nearest directory above.

A file may state a licence in one sentence or in a header of many lines, so
each place that speaks of a licence is read at several widths: its sentence, its
run of such lines, its paragraph, and the neighbouring paragraphs that speak of a
licence too. A licence file (LICENSE, COPYING and the like) is also read as a
whole. Each distinct statement is compared once with licence templates, by the
cosine of sparse TF-IDF vectors with weights from all statements; where
statements overlap, the one closest to its template counts. A file
without a licence of its own inherits those of the licence files in the
nearest directory above it that has any.

Defined cases: a null or empty text states nothing; a file without path inherits
nothing; repeated rows get a result each; an empty table gives an empty
result. Other columns are kept.
"""

from __future__ import annotations

import re
from bisect import bisect, insort
from itertools import groupby

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from pulsebands.llm.license_texts import TEMPLATES, TITLES
from pulsebands.llm.row_batches import map_rows
from pulsebands.session import materialize

SPEAKS = re.compile(r"licen[sc]e|copying permission|redistribut|copyright|public domain|permission is hereby", re.IGNORECASE)
LICENSE_FILE = re.compile(r"(?:^|/)(?:un)?(?:licen[sc]e|copying|copyright)[^/]*$", re.IGNORECASE)
WORD = re.compile(r"[a-z0-9]+(?:[.-][a-z0-9]+)*")
COMMENT = re.compile(r"\s*(?:#|//|/?\*|--|;|%|<!--)")
# Where a sentence ends or a line starts anew.
SENTENCE_END = re.compile(r"(?<=[.;!?])\s+(?=[A-Z])|\n\W*(?=[A-Z])")
MIN_COSINE, MIN_TITLE_COSINE = 0.6, 0.85
STATEMENTS = "is_license_file boolean, statements array<struct<start:bigint,end:bigint,title:boolean,statement:string>>"
LONGEST_TITLE = max(len(WORD.findall(text.lower())) for _, text in TITLES) + 3
PARAGRAPH = re.compile(r"\S(?:.|\n(?!\s*\n))*")


def places(text: str) -> set[tuple[int, int]]:
    """Start and end of all parts of the text, narrow and wide, that speak of a licence."""
    if not SPEAKS.search(text):
        return set()
    lines, at = [], 0
    for line in text.split("\n"):
        kind = (1 + bool(COMMENT.match(line))) if WORD.search(line.lower()) else 0
        lines.append((at, at + len(line), bool(SPEAKS.search(line)), kind))
        at += len(line) + 1

    def joined(parts: list[tuple], by: int) -> list[tuple]:
        groups = [list(g) for _, g in groupby(parts, lambda part: part[by])]
        return [(g[0][0], g[-1][1], any(part[2] for part in g), g[0][3]) for g in groups]

    # Comments and other lines are paragraphs of their own, and so is what empty lines part.
    paragraphs = [p for p in joined(lines, 3) if p[3]]
    found = {p[:2] for parts in (joined(lines, 2), paragraphs, joined(paragraphs, 2)) for p in parts if p[2]}
    for start, end, speaks, _ in paragraphs:
        if speaks:
            ends = [(m.start(), m.end()) for m in SENTENCE_END.finditer(text, start, end)]
            sentences = zip([start, *[b for _, b in ends]], [*[a for a, _ in ends], end])
            found.update((a, b) for a, b in sentences if SPEAKS.search(text, a, b))
    return found


def title_places(text: str) -> set[tuple[int, int]]:
    """Paragraphs of no more words than the title of a licence has, each alone and with the next one."""
    found = [(m.start(), m.end(), len(WORD.findall(m[0].lower()))) for m in PARAGRAPH.finditer(text)]
    short = {(a, b) for a, b, n in found if 0 < n <= LONGEST_TITLE}
    return short | {(a[0], b[1]) for a, b in zip(found, found[1:]) if 0 < a[2] + b[2] <= LONGEST_TITLE}


def statements(path: str | None, text: str | None) -> tuple[bool, list[dict]]:
    """Whether this is a licence file, and its statements: places, and words with single spaces."""
    text = text or ""
    is_license_file = bool(LICENSE_FILE.search(path or ""))
    found = {(*place, False) for place in places(text)}
    if is_license_file:
        found |= {(0, len(text), False)} | {(*place, True) for place in title_places(text)}
    rows = [
        {"start": a, "end": b, "title": is_title, "statement": " ".join(WORD.findall(text[a:b].lower()))} for a, b, is_title in sorted(found)
    ]
    return is_license_file, [row for row in rows if row["statement"]]


def closest(matches: list[dict]) -> tuple[list[str], float]:
    """The licences of a file, and the best cosine; of matches that overlap, the one with the higher cosine counts."""
    licenses = {m["license"] for m in matches if m["title"]}
    first_title = min((m["start"] for m in matches if m["title"]), default=None)
    if first_title is not None:
        matches = [m for m in matches if m["title"] or m["end"] <= first_title]
    taken: list[tuple[int, int]] = []
    for m in sorted(matches, key=lambda m: (-m["cosine"], m["start"], -m["end"])):
        k = bisect(taken, (m["start"], m["end"]))
        if (k and taken[k - 1][1] > m["start"]) or (k < len(taken) and taken[k][0] < m["end"]):
            continue
        insort(taken, (m["start"], m["end"]))
        licenses.add(m["license"])
    return sorted(licenses), max(m["cosine"] for m in matches)


def _terms(rows: DataFrame, key: str, text: str) -> DataFrame:
    return rows.select(key, F.explode(F.split(text, " ")).alias("term")).groupBy(key, "term").agg(F.count(F.lit(1)).alias("tf"))


def match_templates(texts: DataFrame, min_cosine: float = MIN_COSINE) -> DataFrame:
    """For each distinct ``statement`` that resembles a template: statement_id, title, license and cosine.

    Statements that are titles are compared with the titles of licences, others with the rest.
    """
    spark = texts.sparkSession
    words = [(k, name, " ".join(WORD.findall(text.lower()))) for k, (name, text) in enumerate(TEMPLATES + TITLES)]
    templates = spark.createDataFrame(words, "template int, license string, text string")
    terms = materialize(_terms(texts, "statement_id", "statement"), "statement-terms")
    template_terms = _terms(templates, "template", "text")

    # How rare a word is among all statements and templates.
    both = terms.select("term").unionAll(template_terms.select("term"))
    n = texts.count() + len(words)
    rarity = both.groupBy("term").agg((F.log(F.lit(float(n)) / F.count(F.lit(1))) + 1).alias("rarity"))
    rarity = materialize(rarity, "term-rarity")

    def weighted(rows: DataFrame) -> DataFrame:
        return rows.join(rarity, "term").withColumn("w", (1 + F.log("tf")) * F.col("rarity"))

    template_terms = weighted(template_terms)
    norms = template_terms.groupBy("template").agg(F.sqrt(F.sum(F.col("w") * F.col("w"))).alias("norm"))
    template_terms = template_terms.join(norms, "template").select("template", "term", (F.col("w") / F.col("norm")).alias("tw"))

    own = materialize(weighted(terms).select("statement_id", "term", "w"), "statement-weights")
    lengths = own.groupBy("statement_id").agg(F.sqrt(F.sum(F.col("w") * F.col("w"))).alias("length"))
    # The templates are a few hundred words, whatever the input.
    products = own.join(F.broadcast(template_terms), "term").groupBy("statement_id", "template").agg(
        F.sum(F.col("w") * F.col("tw")).alias("product")
    )
    best = products.groupBy("statement_id", (F.col("template") >= len(TEMPLATES)).alias("title")).agg(
        F.max(F.struct("product", -F.col("template"))).alias("best")
    )
    return (
        best.join(lengths, "statement_id")
        .select("statement_id", "title", (-F.col("best.col2")).alias("template"), (F.col("best.product") / F.col("length")).alias("cosine"))
        .where(F.col("cosine") >= F.when(F.col("title"), MIN_TITLE_COSINE).otherwise(min_cosine))
        .join(F.broadcast(templates.select("template", "license")), "template")
        .select("statement_id", "title", "license", "cosine")
    )


def nearest_licenses(directories: DataFrame, licensed: DataFrame) -> DataFrame:
    """For each ``directory`` the licences of the nearest one in ``licensed`` that is the same or above."""
    parts = F.split("directory", "/")
    above = directories.select(
        "directory", F.explode(F.transform(F.sequence(F.lit(0), F.size(parts)), lambda k: F.struct(k.alias("depth"), F.array_join(F.slice(parts, 1, k), "/").alias("up")))).alias("at")
    ).select("directory", "at.depth", "at.up")
    found = above.join(licensed.withColumnRenamed("directory", "up"), "up")
    return found.groupBy("directory").agg(F.max(F.struct("depth", "up", "inherited")).alias("nearest")).select(
        "directory", F.col("nearest.up").alias("license_directory"), F.col("nearest.inherited").alias("inherited")
    )


def scan_licenses(files: DataFrame, min_cosine: float = MIN_COSINE) -> DataFrame:
    """``files`` (path, text) with text replaced by licenses (sorted names), cosine, origin and license_directory.

    ``origin`` is ``own``, ``inherited`` or null where no licence was found;
    ``cosine`` is that of the file's best statement.
    """
    others = [c for c in files.columns if c != "text"]
    held = files.select("path", "path", "text", F.struct(F.lit(0), *[F.col(f"`{c}`") for c in others]).alias("file")).toDF(
        "path", "name", "text", "file"
    )
    directory = F.regexp_replace(F.coalesce("path", F.lit("")), r"/?[^/]*$", "")
    rows = materialize(
        map_rows(held, ["name", "text"], statements, STATEMENTS)
        .withColumn("directory", directory)
        .withColumn("row", F.monotonically_increasing_id()),
        "license-statements",
    )
    said = rows.select("row", F.inline("statements")).withColumn("statement_id", F.sha2("statement", 256))
    distinct = materialize(said.select("statement_id", "statement").distinct(), "distinct-statements")
    known = materialize(match_templates(distinct, min_cosine), "known-statements")
    matches = (
        said.select("row", "start", "end", "title", "statement_id").join(known, ["statement_id", "title"]).groupBy("row")
        .agg(F.collect_list(F.struct("start", "end", "title", "license", "cosine")).alias("matches"))
    )
    own = map_rows(matches, ["matches"], closest, "licenses array<string>, cosine double")
    own = materialize(own, "own-licenses")

    license_files = rows.where("is_license_file").select("row", "directory").join(own, "row")
    licensed = license_files.select("directory", F.explode("licenses").alias("one")).groupBy("directory").agg(
        F.sort_array(F.collect_set("one")).alias("inherited")
    )
    directories = rows.where(F.col("path").isNotNull()).select("directory").distinct()
    nearest = materialize(nearest_licenses(directories, materialize(licensed, "licensed-directories")), "nearest-licenses")

    joined = rows.select("row", "file", F.when(F.col("path").isNotNull(), F.col("directory")).alias("directory"))
    joined = materialize(joined.join(own, "row", "left"), "files-with-own").join(nearest, "directory", "left")
    is_own, is_inherited = F.col("licenses").isNotNull(), F.col("inherited").isNotNull()
    new = ("licenses", "cosine", "origin", "license_directory")
    return joined.select(
        *[F.col("file")[c].alias(c) for c in others if c not in new],
        F.coalesce("licenses", "inherited").alias("licenses"),
        "cosine",
        F.when(is_own, "own").when(is_inherited, "inherited").alias("origin"),
        F.when(~is_own, F.col("license_directory")).alias("license_directory"),
    )
