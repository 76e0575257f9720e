"""Quality rules for documents: word and line repetition, and compression bands.

Repetitive text compresses far better than prose, random characters far worse.
Each document is compressed whole, and again in fixed chunks, so that a bad
passage inside a long text shows; the last chunk ends with the text and may overlap
the one before. Both ratios must lie within limits that
depend on the length, because a longer text of the same kind compresses better.

Defined cases: a null or empty text has no words and fails; repeated rows
get a result each; an empty table gives an empty result.
"""

from __future__ import annotations

import numpy as np
import zstandard
from pyspark.sql import DataFrame

from pulsebands.llm.row_batches import map_rows

# (bytes below which the row holds, lowest and highest ratio of UTF-8 bytes to zstandard bytes).
# Prose in European languages has 1.3 to 2.0 at 500 bytes and 2.2 to 3.2 at 50 kB; base64 has at most 1.35.
DOCUMENT_BANDS = (
    (512, 0.9, 3.0),
    (2048, 1.2, 3.5),
    (8192, 1.45, 4.0),
    (65536, 1.5, 4.5),
    (float("inf"), 1.5, 5.0),
)
CHUNK_BYTES = 4096
CHUNK_BAND = (1.45, 4.0)
# A document goes when more than this share of its chunks is outside the band.
MAX_BAD_CHUNKS = 0.2
LEVEL = 3

MIN_WORDS = 50
MAX_REPEATED_WORDS_PERCENT = 50

ASCII_SPACE = " \t\n\x0b\f\r"
SYMBOLS = "#*$%&|<>"

MEASURES = (
    "n_words bigint, word_chars bigint, n_symbols bigint, n_dup_lines bigint, "
    "n_repeat_words bigint, base_failed boolean, kept boolean, ratio double, n_chunks bigint, n_bad_chunks bigint"
)


def repeated_words(words: list[bytes], width: int = 3) -> int:
    """Words inside a window of ``width`` words that occurs twice or more."""
    n = len(words) - width + 1
    if n < 2:
        return 0
    numbers: dict[bytes, int] = {}
    ids = np.array([numbers.setdefault(w, len(numbers)) for w in words], np.int64)
    keys, size = ids[:n], len(numbers)
    for k in range(1, width):
        keys = keys * size + ids[k : n + k]
        if k + 1 < width and len(numbers) > 2_000_000:  # renumber before the next product would overflow
            keys = np.unique(keys, return_inverse=True)[1]
    ordered = np.sort(keys)
    twice = ordered[1:][ordered[1:] == ordered[:-1]]
    if not len(twice):
        return 0
    found = np.isin(keys, twice)
    inside = np.zeros(len(words), bool)
    for k in range(width):
        inside[k : n + k] |= found
    return int(inside.sum())


def compression(data: bytes, compressor: zstandard.ZstdCompressor) -> tuple[float, int, int]:
    """Ratio of the whole text, number of chunks, and how many of these are outside the band."""
    ratio = len(data) / len(compressor.compress(data))
    starts = [*range(0, len(data) - CHUNK_BYTES + 1, CHUNK_BYTES)]
    if starts and len(data) % CHUNK_BYTES:
        starts.append(len(data) - CHUNK_BYTES)
    low, high = CHUNK_BAND
    view = memoryview(data)
    bad = sum(
        not low <= CHUNK_BYTES / len(compressor.compress(view[s : s + CHUNK_BYTES])) <= high for s in starts
    )
    return ratio, len(starts), bad


def judge(text: str | None, compressor: zstandard.ZstdCompressor) -> tuple:
    text = text or ""
    data = text.encode("utf-8", "replace")
    words = data.split()  # bytes split at ASCII white space only
    lines = [line for line in text.split("\n") if line.strip(ASCII_SPACE)]
    n_repeated = repeated_words(words)
    base_failed = len(words) < MIN_WORDS or 100 * n_repeated > MAX_REPEATED_WORDS_PERCENT * len(words)
    ratio, n_chunks, n_bad = compression(data, compressor)
    low, high = next((low, high) for below, low, high in DOCUMENT_BANDS if len(data) < below)
    return (
        len(words),
        len(text) - sum(map(text.count, ASCII_SPACE)),
        sum(map(text.count, SYMBOLS)),
        len(lines) - len(set(lines)),
        n_repeated,
        base_failed,
        not base_failed and low <= ratio <= high and n_bad <= MAX_BAD_CHUNKS * n_chunks,
        ratio,
        n_chunks,
        n_bad,
    )


def quality_rules(documents: DataFrame) -> DataFrame:
    """A row of measures and the verdict ``kept`` for each document; ``text`` is replaced by them.

    Other columns are passed on, except those named like a measure.
    """
    return map_rows(documents, ["text"], judge, MEASURES, lambda: (zstandard.ZstdCompressor(level=LEVEL),))
