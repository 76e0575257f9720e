"""Secrets in texts: known patterns, and random strings found by token efficiency.

A byte-pair vocabulary is learned from ordinary text, so words and identifiers
need few tokens for their length, and random strings need many. A string
with a letter that has few characters per token, alone or among words joined to it by
separators as in a path, is reported as
``random``, unless it is a known digest or identifier (a hex digest named as
such, a UUID, a number with a unit or separators).

Positions count code points; ends are exclusive. Defined cases: a null text
counts as empty and has no secrets; repeated rows get a result each; an empty
table gives an empty result.
"""

from __future__ import annotations

import os
import re
from bisect import bisect_right

import tiktoken
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from pulsebands.llm.row_batches import map_rows
from pulsebands.llm.vocabulary import load_vocabulary, read_ranks

KINDS = ("assign", "access", "hex", "random")

KEYWORDS = ("password", "passwd", "secret", "token", "apikey", "api_key")
ASSIGN = re.compile(
    r"""(password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""", re.ASCII | re.IGNORECASE
)
ACCESS = re.compile(r"AKIA[A-Z0-9]+")
HEX = re.compile(r"[0-9a-f]+")
LONG_HEX = re.compile(r"[0-9a-f]{24,}")
MIN_ASSIGNED, MIN_ACCESS = 6, 20

# A candidate: a run of these characters of this length, or neighbouring parts of one.
MIN_RANDOM = 20
RUN = re.compile(rf"[A-Za-z0-9+/_=-]{{{MIN_RANDOM},}}")
UUID = r"[0-9a-f]{8}-[0-9a-f]{4}-[0-9a-f]{4}-[0-9a-f]{4}-[0-9a-f]{12}"
PART = re.compile(rf"(?<![A-Za-z0-9]){UUID}(?![A-Za-z0-9])|[A-Za-z0-9+]+", re.IGNORECASE)
LETTER = re.compile(r"[A-Za-z]")
# Random base64 has 1.3 to 1.6 characters per token, identifiers and prose 2.3 and more.
MAX_CHARS_PER_TOKEN = 1.7

KNOWN = re.compile(
    rf"{UUID}"
    r"|[0-9A-F]{32}|[0-9A-F]{40}|[0-9A-F]{64}|[0-9A-F]{128}"  # digests in capitals
    r"|sha(1|256|384|512)-[A-Za-z0-9+/]+=*"  # integrity attributes
    r"|[0-9_/+=-]+[A-Za-z]{0,3}",  # dates, telephone and serial numbers, sizes
    re.IGNORECASE,
)

SPAN_TYPE = "array<struct<kind:string,start:bigint,end:bigint>>"


def pattern_spans(text: str) -> list[tuple[int, int, str]]:
    """The spans of the fixed patterns, leftmost and without overlap for each kind."""
    found = []
    lower = text.lower()
    if any(word in lower for word in KEYWORDS):
        found += [(*m.span(), "assign") for m in ASSIGN.finditer(text) if len(m[2]) >= MIN_ASSIGNED]
    found += [(*m.span(), "access") for m in ACCESS.finditer(text) if len(m[0]) >= MIN_ACCESS]
    found += [(*m.span(), "hex") for m in LONG_HEX.finditer(text)]
    return found


def covered(spans: list[tuple[int, int, str]]) -> tuple[list[int], list[int]]:
    """Starts and ends of the stretches that the spans cover, in order."""
    starts, ends = [], []
    for start, end, _ in sorted(spans):
        if ends and start < ends[-1]:
            ends[-1] = max(ends[-1], end)
        else:
            starts.append(start)
            ends.append(end)
    return starts, ends


def is_random(string: str, words: tiktoken.Encoding) -> bool:
    return not KNOWN.fullmatch(string) and len(string) <= MAX_CHARS_PER_TOKEN * len(words.encode_ordinary(string))


def random_parts(run: str, words: tiktoken.Encoding) -> list[tuple[int, int]]:
    """Start and end of each stretch of random parts between separators that is long enough."""
    found, start, end = [], 0, 0
    for part in PART.finditer(run):
        if is_random(part[0], words):
            start, end = (start if end else part.start()), part.end()
        else:
            found.append((start, end))
            end = 0
    return [(a, b) for a, b in [*found, (start, end)] if b - a >= MIN_RANDOM and is_random(run[a:b], words)]


def find_secrets(text: str | None, words: tiktoken.Encoding) -> tuple[list[dict]]:
    text = text or ""
    spans = pattern_spans(text)
    starts, ends = covered(spans)

    def is_free(start: int, end: int) -> bool:
        following = bisect_right(ends, start)
        return following == len(ends) or starts[following] >= end

    for run in RUN.finditer(text):
        start, end = run.span()
        if KNOWN.fullmatch(run[0]) or not LETTER.search(run[0]):
            continue
        if is_free(start, end) and is_random(run[0], words):
            spans.append((start, end, "random"))
            continue
        parts = [(start + a, start + b) for a, b in random_parts(run[0], words)]
        spans += [(a, b, "random") for a, b in parts if is_free(a, b) and LETTER.search(text, a, b)]
    spans.sort(key=lambda s: (s[0], KINDS.index(s[2])))
    return ([{"kind": kind, "start": start, "end": end} for start, end, kind in spans],)


def _setup(spark: SparkSession, vocabulary_path: str | None):
    path = vocabulary_path or os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.tiktoken")
    ranks = read_ranks(spark, path)
    return lambda: (load_vocabulary(ranks.value),)


def scan_secrets(documents: DataFrame, vocabulary_path: str | None = None) -> DataFrame:
    """``documents`` with ``text`` replaced by ``secrets``, an array of kind, start and end by start.

    ``vocabulary_path`` is a tiktoken rank file, by default the one in the
    folder TOKENIZER_DIR.
    """
    setup = _setup(documents.sparkSession, vocabulary_path)
    return map_rows(documents, ["text"], find_secrets, f"secrets {SPAN_TYPE}", setup)


def redact(text: str | None, words: tiktoken.Encoding) -> tuple[str | None, bool]:
    """The text with each secret (or several that overlap) replaced by its kind in brackets."""
    (spans,) = find_secrets(text, words)
    parts, at = [], 0
    for span in spans:
        if span["start"] >= at:
            parts += [text[at : span["start"]], f"[{span['kind']}]"]
        at = max(at, span["end"])
    return ("".join(parts) + text[at:] if spans else text, bool(spans))


def redact_secrets(documents: DataFrame, vocabulary_path: str | None = None) -> DataFrame:
    """``documents`` with the secrets in ``text`` replaced, and a column ``redacted`` that tells where."""
    setup = _setup(documents.sparkSession, vocabulary_path)
    return map_rows(documents, ["text"], redact, "text string, redacted boolean", setup)


def joined(spans, kinds: tuple[str, ...]) -> F.Column:
    """Spans of the given kinds as kind:start:end, joined by commas."""
    wanted = F.filter(spans, lambda s: s["kind"].isin(*kinds))
    return F.array_join(F.transform(wanted, lambda s: F.concat_ws(":", s["kind"], s["start"], s["end"])), ",")
