"""Every operator gives a defined result for odd rows, clashing column names and empty tables."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

import corpus_pipeline
from pulsebands.llm.compression_rules import quality_rules
from pulsebands.llm.exact_dedup import DigestIndex
from pulsebands.llm.language_id import identify_languages
from pulsebands.llm.license_scan import scan_licenses
from pulsebands.llm.line_dedup import drop_repeated_lines
from pulsebands.llm.main_text import extract_main_text
from pulsebands.llm.merge_dropout import decode, encode_with_dropout
from pulsebands.llm.packing import pack, token_pieces
from pulsebands.llm.secret_scan import redact_secrets, scan_secrets
from pulsebands.llm.simhash import near_duplicates
from pulsebands.session import run_dir

ONE_ROW_EACH = {
    "main text": lambda docs: extract_main_text(docs.withColumn("html", F.col("text"))),
    "languages": lambda docs: identify_languages(
        docs.withColumn("html", F.col("text")).withColumn("url", F.col("source")),
        docs.sparkSession.createDataFrame([("one text", "en"), ("ein Text", "de")], "text string, lang string"),
    ),
    "licences": lambda docs: scan_licenses(docs.withColumn("path", F.col("source"))),
    "quality_rules": quality_rules,
    "exact": lambda docs: DigestIndex(docs.sparkSession, run_dir(docs.sparkSession, "index"), 2).add(docs, "first"),
    "lines": drop_repeated_lines,
    "near": near_duplicates,
    "secrets": scan_secrets,
    "redaction": redact_secrets,
    "pieces": encode_with_dropout,
}


@pytest.mark.parametrize("name", ONE_ROW_EACH)
def test_one_row_for_each_document(name, odd_documents, no_documents):
    operator = ONE_ROW_EACH[name]
    rows = operator(odd_documents).select("doc_id").collect()
    assert sorted(str(r.doc_id) for r in rows) == sorted(str(r.doc_id) for r in odd_documents.select("doc_id").collect())
    assert operator(no_documents).count() == 0


def test_packing_takes_every_document(odd_documents, no_documents):
    placed = pack(token_pieces(odd_documents)).where("piece = 0")
    assert placed.count() == odd_documents.count()
    assert pack(token_pieces(no_documents)).count() == 0


def test_pieces_decode_to_the_text(odd_documents):
    texts = odd_documents.select("doc_id", "text")
    back = decode(encode_with_dropout(texts, dropout=0.3, seed=5))
    expected = sorted((str(r.doc_id), r.text or "") for r in texts.collect())
    assert sorted((str(r.doc_id), r.text) for r in back.collect()) == expected


def test_pipeline_keeps_the_columns(spark, odd_documents, no_documents):
    for start in (odd_documents, no_documents):
        docs = start
        for _, stage in corpus_pipeline.STAGES[:-1]:
            docs = stage(spark, docs, "")
            assert docs.columns == start.columns
        docs = corpus_pipeline.STAGES[-1][1](spark, docs, "")
        # Of the long text, its two copies with one id are one document; of 8 and 9 the first stays.
        kept = {r.doc_id for r in docs.select("doc_id").distinct().collect()}
        assert kept == (set() if start is no_documents else {None, 5, 8, 10})
