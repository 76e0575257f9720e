"""Token alignment against a plain walk over both token lists, with other libraries' encodings."""

from __future__ import annotations

import os
import random
from collections import Counter

import numpy as np
import pytest
import sentencepiece
from made_up_text import prose
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from pulsebands.llm.token_alignment import align_tokens, with_link_scores
from pulsebands.llm.token_groups import ID_BITS, START, GroupWriter


def tokens(rng: random.Random, length: int) -> np.ndarray:
    ends = sorted({length, *(rng.randrange(1, length + 1) for _ in range(length // 2))})
    return np.array([end << ID_BITS | rng.randrange(50) for end in ends], np.int64)


@pytest.mark.parametrize("seed", range(200))
def test_fragments_join_in_any_order(seed):
    rng, writer = random.Random(seed), GroupWriter(50)
    a, b = tokens(rng, 30), tokens(rng, 30)
    cuts = [[0, *sorted(rng.randrange(len(t) + 1) for _ in range(4)), len(t)] for t in (a, b)]
    parts = [writer.fragment(a[i:j], b[k:m]) for i, j, k, m in zip(cuts[0], cuts[0][1:], cuts[1], cuts[1][1:])]
    parts[0] = writer.joined(START, parts[0])
    while len(parts) > 1:
        k = rng.randrange(len(parts) - 1)
        parts[k : k + 2] = [writer.joined(parts[k], parts[k + 1])]
    whole = writer.fragment(a, b, at_end=True)
    assert parts[0].closed == whole.closed and parts[0].links.tolist() == whole.links.tolist()
    assert not len(parts[0].right_a) and not len(parts[0].left_a)


def alphabet() -> dict[str, int]:
    """The byte that each character of a byte-level vocabulary stands for."""
    printable = [*range(33, 127), *range(161, 173), *range(174, 256)]
    others = [b for b in range(256) if b not in printable]
    return {chr(b): b for b in printable} | {chr(256 + k): b for k, b in enumerate(others)}


@pytest.fixture(scope="module")
def plain():
    """Groups of a text as pairs of lists of ids, found token by token."""
    folder = os.environ["TOKENIZER_DIR"]
    words = Tokenizer.from_file(f"{folder}/byte_bpe_50k.json")
    words.encode_special_tokens = True
    pieces = sentencepiece.SentencePieceProcessor(model_file=f"{folder}/piece_bpe_32k.model")
    letters = alphabet()

    def groups(text: str | None) -> list[tuple[list[int], list[int]]]:
        if not text:
            return []
        a = [(k, bytes(letters[c] for c in words.id_to_token(k))) for k in words.encode(" " + text, add_special_tokens=False).ids]
        b = [(k, pieces.id_to_piece(k)) for k in pieces.encode(text)]
        b = [(k, bytes([int(p[3:5], 16)]) if pieces.is_byte(k) else p.replace("▁", " ").encode()) for k, p in b]
        if b"".join(p for _, p in b) != (" " + text).encode():
            return []
        found, left, right, at_a, at_b = [], [], [], 0, 0
        while a or b:
            if at_a <= at_b:
                k, content = a.pop(0)
                left.append(k)
                at_a += len(content)
            else:
                k, content = b.pop(0)
                right.append(k)
                at_b += len(content)
            if at_a == at_b:
                found.append((left, right))
                left, right = [], []
        return found

    return groups


ODD_TEXTS = [
    None,
    "",
    " ",
    "\n",
    "a",
    "a▁b",
    "<|endoftext|> </s> <s>",
    "  two  spaces \n\n and\tlines ",
    "Größe naïve 　 日本語テキスト \U0001f600 é",
    "x" * 3000,
    "word " * 500,
    prose(1, 900),
    prose(1, 900),
    prose(2, 700) + " ▁",
    "it's  we'll\n'sno " * 80 + " ",
]


@pytest.mark.parametrize("chunk_chars", [90, 32_768])
def test_same_as_plain_walk(spark, plain, chunk_chars):
    rows = list(enumerate(ODD_TEXTS)) + [(None, "no id")]
    docs = spark.createDataFrame(rows, "doc_id bigint, text string").withColumn("links", F.lit(1)).repartition(3)
    found = with_link_scores(align_tokens(docs, chunk_chars=chunk_chars)).collect()
    expected = {doc_id: plain(text) for doc_id, text in rows}
    counts = Counter((a[-1], b[-1]) for groups in expected.values() for a, b in groups)
    best = Counter()
    for (_, b), n in counts.items():
        best[b] = max(best[b], n)
    assert len(found) == len(rows)
    for row in found:
        groups = expected[row.doc_id]
        links = [(a[-1], b[-1]) for a, b in groups]
        assert row.groups == ";".join(",".join(map(str, a)) + "|" + ",".join(map(str, b)) for a, b in groups)
        assert (row.n_a, row.n_b) == (sum(len(a) for a, _ in groups), sum(len(b) for _, b in groups))
        assert row.n_links == len(groups)
        assert row.count_sum == sum(counts[pair] for pair in links)
        assert row.n_best == sum(counts[a, b] == best[b] for a, b in links)


def test_odd_rows(odd_documents, no_documents):
    assert with_link_scores(align_tokens(odd_documents)).count() == odd_documents.count()
    assert with_link_scores(align_tokens(no_documents)).count() == 0
