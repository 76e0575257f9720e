"""Language of web pages by Bayesian fusion of evidence.

For each page the probability of every language is the product of

* the likelihood of the text under a model of character trigrams,
* the likelihood of the language that the markup declares, given how often
  pages of each language declare it, and
* a prior from the other pages of the same host, smoothed by those of its
  domain, which are smoothed by those with its address suffix, and these by all.

Counts of pages by host, domain, suffix and declared language are expected counts
under the text model, summed by grouped aggregation over all pages. The trigram
model is fitted to a bounded number of different texts of each language.

Defined cases: a null or empty page has no text evidence and is judged by the
rest; a page without a readable address has the prior of all pages; repeated
rows count and get a result each; an empty table gives an empty result. Without
any labelled text the model knows no language and a ValueError tells so.
"""

from __future__ import annotations

import re

import numpy as np
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from pulsebands.llm.main_text import main_text
from pulsebands.llm.row_batches import map_rows
from pulsebands.session import materialize

# The trigram model is fitted to at most this many different labelled texts of each language.
TEXTS_PER_LANGUAGE = 1000
# Parts that a language's texts are first ranked in, so that no task ranks all of them.
PARTS = 64
SLOTS = 1 << 14
# Trigrams of a text repeat each other's evidence, so no text counts for more than this many.
FULL_EVIDENCE = 60
# Pages that a level of the address hierarchy borrows from the level above.
BORROWED = 5.0
LANG_ATTRIBUTE = re.compile(r"<html\b[^>]*?\blang\s*=\s*[\"']?([a-zA-Z]{2,3})(?![a-zA-Z])", re.IGNORECASE)


def slots(text: str) -> np.ndarray:
    """The table slot of each character trigram, in lower case, with white space as one space."""
    codes = np.frombuffer(f" {' '.join(text.lower().split())} ".encode("utf-32-le"), "<u4").astype(np.uint64)
    if len(codes) < 3:
        return np.zeros(0, np.int64)
    mixed = (codes[:-2] * np.uint64(961) + codes[1:-1] * np.uint64(31) + codes[2:]) * np.uint64(0x9E3779B97F4A7C15)
    return (mixed >> np.uint64(64 - 14)).astype(np.int64)


def fit_trigrams(labelled: DataFrame, limit: int = TEXTS_PER_LANGUAGE) -> tuple[list[str], np.ndarray]:
    """Languages, and the log-probability of each slot in each, from rows of text and lang.

    Copies of a text count once. Of each language the ``limit`` texts with the smallest
    hash are taken, so the sample is the same in every run.
    """
    known = labelled.where(F.col("text").isNotNull() & F.col("lang").isNotNull()).select("text", F.lower("lang").alias("lang"))
    known = known.withColumn("h", F.xxhash64("text"))
    chosen = known.select("lang", "h").distinct().withColumn("part", F.pmod("h", F.lit(PARTS)))
    for keys in (("lang", "part"), ("lang",)):
        chosen = chosen.withColumn("rank", F.row_number().over(Window.partitionBy(*keys).orderBy("h"))).where(F.col("rank") <= limit)
    rows = known.join(F.broadcast(chosen.select("lang", "h")), ["lang", "h"], "left_semi")
    rows = rows.groupBy("lang", "h").agg(F.any_value("text").alias("text"))
    counted = map_rows(rows, ["text"], lambda text: (np.bincount(slots(text), minlength=SLOTS).tolist(),), "counts array<bigint>")
    by_slot = counted.select("lang", F.posexplode("counts")).where("col > 0").groupBy("lang", "pos").agg(F.sum("col").alias("n"))
    table = by_slot.toPandas()  # at most a row for each language and slot
    if table.empty:
        raise ValueError("there is no labelled text to learn languages from")
    languages = sorted(table["lang"].unique())
    counts = np.full((len(languages), SLOTS), 0.5)
    counts[[languages.index(x) for x in table["lang"]], table["pos"]] += table["n"]
    return languages, np.log(counts / counts.sum(1, keepdims=True))


def text_evidence(html: str | None, weights: np.ndarray) -> tuple[str | None, list[float], list[float]]:
    """Declared language, log-likelihood of the text per language, and the shares these give."""
    declared = LANG_ATTRIBUTE.search(html or "")
    found = slots(main_text(html)[0])
    fit = weights[:, found].sum(1) * min(1, FULL_EVIDENCE / max(1, len(found)))
    fit -= fit.max()
    shares = np.exp(fit) / np.exp(fit).sum()
    return declared and declared[1].lower(), fit.tolist(), shares.tolist()


def _expected(rows: DataFrame, keys: list[str], n: int, shares: str = "shares") -> DataFrame:
    """Sum of the pages' shares of each language, by group."""
    sums = rows.groupBy(*keys).agg(*[F.sum(F.col(shares)[k]).alias(f"s{k}") for k in range(n)])
    return sums.select(*keys, F.array(*[f"s{k}" for k in range(n)]).alias("pages"))


def _smoothed(own, above) -> F.Column:
    """Shares of a group that borrows pages from the group above it."""
    total = F.aggregate(own, F.lit(0.0), lambda a, x: a + x) + BORROWED
    return F.zip_with(own, above, lambda x, p: (x + BORROWED * p) / total)


def host_priors(pages: DataFrame, n: int) -> DataFrame:
    """host, its expected pages per language, and the shares of its domain, all smoothed from the suffix down."""
    hosts = materialize(_expected(pages, ["host", "domain", "suffix"], n), "hosts")
    domains = materialize(_expected(hosts, ["domain", "suffix"], n, "pages"), "domains")
    suffixes = materialize(_expected(domains, ["suffix"], n, "pages"), "suffixes")
    everything = _expected(suffixes.withColumn("one", F.lit(1)), ["one"], n, "pages").select("pages").first()
    total = np.array(everything["pages"] if everything else [1.0] * n) + 1.0
    overall = F.array(*[F.lit(float(x)) for x in total / total.sum()])
    suffixes = suffixes.select("suffix", _smoothed(F.col("pages"), overall).alias("above"))
    domains = domains.join(suffixes, "suffix").select("domain", _smoothed(F.col("pages"), F.col("above")).alias("above"))
    return hosts.join(materialize(domains, "domain-priors"), "domain").select("host", F.col("pages").alias("host_pages"), "above")


def identify_languages(pages: DataFrame, labelled: DataFrame) -> DataFrame:
    """``pages`` (url, html) with html replaced by the evidence and the result.

    Adds declared, text_language, language and probability. ``labelled`` has
    the columns text and lang.
    """
    languages, weights = fit_trigrams(labelled)
    n = len(languages)
    weights_sent = pages.sparkSession.sparkContext.broadcast(weights)
    held = pages.select("url", "html", F.struct(F.lit(0), *[F.col(f"`{c}`") for c in pages.columns if c != "html"]).alias("page"))
    made = "declared string, fit array<double>, shares array<double>"
    host = F.lower(F.regexp_extract(F.coalesce("url", F.lit("")), r"^[A-Za-z][A-Za-z0-9+.-]*://(?:[^/?#@]*@)?([^/?#:]+)", 1))
    rows = materialize(
        map_rows(held, ["html"], text_evidence, made, lambda: (weights_sent.value,))
        .withColumn("host", host)
        .withColumn("domain", F.substring_index("host", ".", -2))
        .withColumn("suffix", F.substring_index("host", ".", -1)),
        "page-evidence",
    )

    # Declared codes have two or three letters, so there are fewer than 20,000 of them.
    declared = _expected(rows.where(F.col("declared").isNotNull()), ["declared"], n).withColumnRenamed("pages", "says")
    declared = materialize(declared, "declared-languages")
    totals = declared.agg(*[F.coalesce(F.sum(F.col("says")[k]), F.lit(0.0)).alias(f"t{k}") for k in range(n)]).first()
    likelihood = F.array(
        *[F.log((F.col("says")[k] + F.when(F.col("declared") == language, 1.0).otherwise(0.01)) / (totals[k] + 2.0))
          for k, language in enumerate(languages)]
    )
    declared = declared.select("declared", likelihood.alias("says"))

    priors = materialize(host_priors(rows, n), "host-priors")
    joined = rows.join(priors, "host", "left").join(F.broadcast(declared), "declared", "left")
    # A page is no evidence for itself: its own share is taken out of its host's pages.
    others = F.zip_with("host_pages", "shares", lambda a, b: F.greatest(a - b, F.lit(0.0)))
    none = F.array_repeat(F.lit(0.0), n)
    log_prior = F.transform(_smoothed(others, F.col("above")), lambda p: F.log(p))
    fused = F.zip_with(
        F.zip_with("fit", log_prior, lambda a, b: a + b), F.coalesce("says", none), lambda a, b: a + b
    )
    names = F.array(*[F.lit(x) for x in languages])
    scored = joined.select("page", "declared", "fit", fused.alias("fused")).withColumn("best", F.array_max("fused"))
    weight = F.aggregate("fused", F.lit(0.0), lambda a, x: a + F.exp(x - F.col("best")))
    own = [c for c in pages.columns if c not in ("html", "declared", "text_language", "language", "probability")]
    return scored.select(
        *[F.col("page")[c].alias(c) for c in own],
        "declared",
        F.when(
            F.array_max("fit") > F.array_min("fit"), names[F.array_position("fit", F.array_max("fit")).cast("int") - 1]
        ).alias("text_language"),
        names[F.array_position("fused", F.col("best")).cast("int") - 1].alias("language"),
        (1 / weight).alias("probability"),
    )
