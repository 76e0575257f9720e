"""Packing and piece encoding: round trips and comparison with the tokenizer libraries."""

from __future__ import annotations

import os

import numpy as np
import pytest
import sentencepiece
from made_up_text import documents_with_copies, prose
from tokenizers import Tokenizer

from pulsebands.llm.merge_dropout import DropoutEncoder, characters, decode_ids, encoded_texts, piece_bytes
from pulsebands.llm.packing import pack, packed_sequences, token_pieces
from pulsebands.llm.pattern_packing import pack_lengths

FOLDER = os.environ["TOKENIZER_DIR"]


def test_sequences_hold_every_document(spark):
    rows = documents_with_copies() + [(11, None), (12, prose(5, 9000)), (13, "<|endoftext|> 's  \n\n x")]
    size = 256
    placed = pack(token_pieces(spark.createDataFrame(rows, "doc_id bigint, text string"), size=size), size=size).cache()
    tokenizer = Tokenizer.from_file(os.path.join(FOLDER, "byte_bpe_50k.json"))
    tokenizer.encode_special_tokens = True
    expected = [[*tokenizer.encode(text or "", add_special_tokens=False).ids, 0] for _, text in rows]

    sequences = {r.sequence_id: np.frombuffer(r.ids, "<u4").tolist() for r in packed_sequences(placed).collect()}
    documents: dict = {}
    for r in placed.orderBy("doc_id", "piece").collect():
        ids = documents.setdefault(r.doc_id, [])
        assert r.start == len(ids) and (r.length == size or r.piece == 0)
        ids += sequences[r.sequence_id][r.offset : r.offset + r.length]
    assert documents == {doc_id: ids for (doc_id, _), ids in zip(rows, expected)}
    assert sum(map(len, sequences.values())) == sum(map(len, expected))
    assert max(map(len, sequences.values())) <= size
    assert len(sequences) <= 1.02 * sum(map(len, expected)) / size + 1


@pytest.mark.parametrize("n", [0, 1, 50, 3000, 10**9])
def test_histograms_of_any_size_are_packed_well(n):
    size = 512
    rng = np.random.default_rng(n)
    shares = rng.gamma(1.2, 1, size + 1) * np.exp(-np.arange(size + 1) / 150)
    shares[0] = 0
    counts = rng.multinomial(n, shares / shares.sum())
    packed = pack_lengths(counts, size)
    held = np.zeros(size + 1, np.int64)
    for content, repeats in packed:
        assert sum(content) <= size
        for length in content:
            held[length] += repeats
    assert (held == counts).all()
    used, least = sum(k for _, k in packed), counts @ np.arange(size + 1) / size
    assert used <= 1.005 * least + 1


@pytest.fixture(scope="module")
def model():
    with open(os.path.join(FOLDER, "piece_bpe_32k.model"), "rb") as file:
        return file.read()


TEXTS = ["", " ", "a  b", " a ", "a\n b\r\n", "Größe ſ ﬁ Ⅷ x² y².", "日本語 テキスト", "x" * 300, prose(7, 400), " " * 90 + "end", "1,234.5%"]


def test_without_dropout_pieces_are_those_of_the_library(model):
    library = sentencepiece.SentencePieceProcessor(model_proto=model)
    encoder = DropoutEncoder(model, 0, 0)
    for text in TEXTS:
        assert np.frombuffer(encoder.texts([text])[0], "<u4").tolist() == library.encode(text)


def test_dropout_varies_by_seed_repeats_and_is_lossless(model):
    (content,) = piece_bytes(model)
    found = {}
    for seed in range(4):
        encoders = DropoutEncoder(model, 0.2, seed), DropoutEncoder(model, 0.2, seed)
        for text in [*TEXTS, "▁ literal ▁x"]:
            ids = encoders[0].texts([text])[0]
            assert ids == encoders[1].texts([text])[0]
            assert decode_ids(ids, content) == (text,)
            found.setdefault(text, set()).add(ids)
    assert len(found[prose(7, 400)]) == 4


def test_both_agendas_merge_alike(model):
    encoder = DropoutEncoder(model, 0.2, 1)
    for text in TEXTS:
        words = encoder.parts.findall(" " + text) if text else []
        keys = encoder.keys(text, len(words)).tolist()
        symbols = np.array([s for word, key in zip(words, keys) for s in encoder._merged_long(characters(word), key)], np.int32)
        assert encoder.texts([None, text]) == [b"", *encoder._ids(symbols, np.array([0, len(symbols)]))]


def test_each_occurrence_of_a_word_is_segmented_anew(model):
    encoder = DropoutEncoder(model, 0.1, 0)
    (content,) = piece_bytes(model)
    found = set()
    for k in range(300):
        ids = np.frombuffer(encoder.texts([f"{k}" + " international" * 20])[0], "<u4").tolist()
        pieces = b"|".join(content[i] for i in ids).replace(b"| ", b"\n ").decode().split("\n")[-20:]
        found.update(pieces)
    assert len(found) > 20
    # The space and the letter are the only candidate, which one occurrence in ten skips.
    pieces = len(encoder.texts([" a" * 20_000])[0]) / 4
    assert abs(pieces / 20_000 - 1.1) < 0.01


def test_texts_together_are_encoded_like_each_alone(model):
    encoder = DropoutEncoder(model, 0.2, 3)
    texts = [None, *TEXTS, "▁", "\U0001f600é " * 40_000, *TEXTS]
    (together,) = encoded_texts([texts], encoder)
    assert together == [encoder.texts([text])[0] for text in texts]
