"""SentencePiece encoding with seeded merge-dropout, and decoding.

A byte-pair model joins neighbouring pieces, best score first, from an agenda of
candidate merges. Here each candidate that comes up is skipped with
probability ``dropout``, decided by a keyed hash of the text, the word's position in it,
the place in the word and the joined piece. So every occurrence of a word is segmented
anew, and the same on every machine and in every repeated task. With dropout 0 the
result is that of the SentencePiece library. Decoding gives back the text exactly.

No piece of such a model spans from the end of a word over a space, so words are
merged one by one: all words of one length in some texts at a time, each step taking the
best candidate of every word. Nothing is remembered between texts.

Defined cases: a null or empty text has no pieces, and decodes to an empty text;
characters without a piece, and a literal U+2581, become byte pieces; repeated
rows get the same pieces; an empty table gives an empty result.
"""

from __future__ import annotations

import functools
import heapq
import os

import numpy as np
import regex
import sentencepiece
import xxhash
from pyspark.sql import DataFrame

from pulsebands.llm.row_batches import map_rows, map_slices

SPACE = "▁"
# Stands for a literal U+2581; no text and no piece contains it.
LITERAL_SPACE = "\udfff"
# The parts of a text that no piece crosses: words with the spaces before them, and, where
# the model keeps letters apart from other characters, runs of either.
BETWEEN_SPACES = regex.compile(r" *[^ ]+| +")
LETTERS_APART = regex.compile(r" *(?:\p{L}+|[^\p{L} ]+)| +")
MIXED_PIECE = regex.compile(r"\p{L}[^\p{L}]|[^\p{L}▁]\p{L}")
# Longer words are merged one at a time, with their agenda in a heap.
SHORT = 64
# Words merged at a time, and characters of texts encoded at a time (one longer text is encoded by itself).
TOGETHER = 4_000
BLOCK_CHARS = 1_000_000
MASK = (1 << 64) - 1
STEP, MIX = 0x9E3779B97F4A7C15, 0xD6E8FEB86659FD93
NONE = np.iinfo(np.int32).max


def mixed(numbers):
    """A hash of 64-bit numbers, for arrays and single ones."""
    for _ in range(2):
        numbers = (numbers ^ (numbers >> 32)) * MIX & MASK
    return numbers ^ (numbers >> 32)


class JoinedPieces:
    """Which piece two neighbouring symbols make together, for arrays of symbols.

    A table with open addressing: a pair is at its hash or at one of the next places.
    """

    BITS = 21

    def __init__(self, pairs: dict[tuple[int, int], int], none: int):
        self.keys = np.full(1 << self.BITS, -1, np.int64)
        self.pieces = np.full(1 << self.BITS, none, np.int32)
        if 2 * len(pairs) > len(self.keys):
            raise ValueError("the model has too many pieces")
        keys = np.array([left << 32 | right for left, right in pairs], np.int64)
        for key, piece, place in zip(keys.tolist(), pairs.values(), self._places(keys).tolist()):
            while self.keys[place] >= 0:
                place = (place + 1) % len(self.keys)
            self.keys[place], self.pieces[place] = key, piece

    def _places(self, keys: np.ndarray) -> np.ndarray:
        return (keys.view(np.uint64) * np.uint64(STEP) >> np.uint64(64 - self.BITS)).view(np.int64)

    def find(self, left: np.ndarray, right: np.ndarray) -> np.ndarray:
        """The joined pieces, or ``none``."""
        keys = left.astype(np.int64) << 32 | right
        places = self._places(keys)
        held = self.keys[places]
        wrong = np.nonzero((held != keys) & (held >= 0))
        while len(wrong[0]):
            places[wrong] = (places[wrong] + 1) % len(self.keys)
            held = self.keys[places[wrong]]
            still = (held != keys[wrong]) & (held >= 0)
            wrong = tuple(axis[still] for axis in wrong)
        return self.pieces[places]


class DropoutEncoder:
    """Encodes texts with the pieces of a model file's content.

    Symbols are the ids of pieces. A character that is no piece has the number of pieces and its
    code point added, and ends as byte pieces if nothing takes it in.
    """

    def __init__(self, model: bytes, dropout: float, seed: int):
        pieces = sentencepiece.SentencePieceProcessor(model_proto=model)
        self.n = pieces.get_piece_size()
        ordinary = [
            k for k in range(self.n) if not (pieces.is_control(k) or pieces.is_unknown(k) or pieces.is_byte(k) or pieces.is_unused(k))
        ]
        self.ids = {pieces.id_to_piece(k): k for k in ordinary}
        self.costs = {piece: -pieces.get_score(k) for piece, k in self.ids.items()}
        self.bytes = np.array([pieces.piece_to_id(f"<0x{b:02X}>") for b in range(256)], np.int32)
        # Order of the pieces in an agenda; pieces of equal score are equal.
        self.order = np.full(self.n + 1, NONE, np.int32)
        self.order[list(self.ids.values())] = np.unique(list(self.costs.values()), return_inverse=True)[1]
        self.symbols = np.arange(self.n, self.n + 0x110000, dtype=np.int32)
        for piece, k in self.ids.items():
            if len(piece) == 1:
                self.symbols[ord(piece)] = k
        self.symbols[ord(" ")], self.symbols[ord(SPACE)] = self.symbols[ord(SPACE)], self.n + ord(SPACE)
        # A space in a text is the mark in a piece.
        symbol = {c: int(self.symbols[ord(" " if c == SPACE else c)]) for c in set("".join(self.ids))} | self.ids
        halves = ((piece[:k], piece[k:], whole) for piece, whole in self.ids.items() for k in range(1, len(piece)))
        self.joined = JoinedPieces({(symbol[a], symbol[b]): whole for a, b, whole in halves if a in symbol and b in symbol}, self.n)
        # Candidates with a hash below this are skipped.
        self.limit = min(int(dropout * 2**64), MASK)
        self.parts = BETWEEN_SPACES if any(map(MIXED_PIECE.search, self.ids)) else LETTERS_APART
        self.seed = seed

    def _merged(self, symbols: np.ndarray, keys: np.ndarray) -> np.ndarray:
        """The symbols that words of one length (a row each) are merged to, with -1 behind them."""
        n, length = symbols.shape
        merged, rows, columns = np.empty_like(symbols), np.arange(n), np.arange(length)
        # For each word: symbols, where they start, the piece that each makes with the next one, and its order in the agenda.
        state = np.empty((n, 4, length), np.int32)
        state[:, 0], state[:, 1], state[:, 2] = symbols, columns, self.n
        state[:, 2, :-1] = self.joined.find(symbols[:, :-1], symbols[:, 1:])
        state[:, 3] = self.order[state[:, 2]]
        while len(rows):
            best = state[:, 3].argmin(axis=1)
            going = state[np.arange(len(rows)), 3, best] < NONE
            if not going.all():
                merged[rows[~going]] = state[~going, 0]
                state, rows, keys, best = state[going], rows[going], keys[going], best[going]
            here = np.arange(len(rows))
            joined = state[here, 2, best]
            candidates = state[here, 1, best].astype(np.uint64) << np.uint64(32) | joined.astype(np.uint64)
            skipped = mixed(keys ^ candidates * np.uint64(STEP)) < np.uint64(self.limit)
            state[here[skipped], 3, best[skipped]] = NONE
            here, best, joined = here[~skipped], best[~skipped], joined[~skipped]
            # The joined piece takes the place of its first symbol, and what is behind it moves up.
            before = state[here]
            after = before.copy()
            np.copyto(after[:, :, :-1], before[:, :, 1:], where=(columns[:-1] > best[:, None])[:, None])
            after[:, :, -1] = -1, 0, self.n, NONE
            each = np.arange(len(here))
            after[each, 0, best] = joined
            for changed in (best, np.maximum(best - 1, 0)):
                found = self.joined.find(after[each, 0, changed], after[each, 0, changed + 1])
                after[each, 2, changed], after[each, 3, changed] = found, self.order[found]
            state[here] = after
        return merged

    def _merged_long(self, symbols: list[str], key: int) -> list[int]:
        """Symbols of the occurrence of a long word that has this key, with the agenda in a heap."""
        n = len(symbols)
        before, after = list(range(-1, n - 1)), list(range(1, n + 1))
        agenda: list[tuple] = []

        def offer(left: int, right: int) -> None:
            if (joined := symbols[left] + symbols[right]) in self.ids:
                heapq.heappush(agenda, (self.costs[joined], left, self.ids[joined], len(symbols[left]), len(symbols[right])))

        for k in range(n - 1):
            offer(k, k + 1)
        while agenda:
            _, left, piece_id, *sizes = heapq.heappop(agenda)
            right = after[left]
            if right >= n or [len(symbols[left]), len(symbols[right])] != sizes:
                continue
            if mixed(key ^ (left << 32 | piece_id) * STEP & MASK) < self.limit:
                continue
            symbols[left], symbols[right] = symbols[left] + symbols[right], ""
            after[left] = following = after[right]
            if following < n:
                before[following] = left
                offer(left, following)
            if before[left] >= 0:
                offer(before[left], left)
        return [self.ids[s] if s in self.ids else self.n + ord(s.replace(LITERAL_SPACE, SPACE)) for s in symbols if s]

    def texts(self, texts: list[str | None]) -> list[bytes]:
        """The ids of each text, as unsigned 32-bit numbers, lowest byte first."""
        words = [self.parts.findall(" " + text) if text else [] for text in texts]
        keys = np.concatenate([np.zeros(0, np.uint64), *(self.keys(text, len(w)) for text, w in zip(texts, words) if text)])
        ends = np.cumsum([0, *(sum(map(len, w)) for w in words)])
        words = [word for w in words for word in w]
        sizes = np.fromiter(map(len, words), np.int64, len(words))
        starts = np.cumsum(sizes) - sizes
        found = self.symbols[np.frombuffer("".join(words).encode("utf-32-le"), "<u4")]
        for size in np.unique(sizes).tolist():
            same = np.flatnonzero(sizes == size)
            if size > SHORT:
                for k in same.tolist():
                    merged = self._merged_long(characters(words[k]), int(keys[k]))
                    found[starts[k] : starts[k] + size] = -1
                    found[starts[k] : starts[k] + len(merged)] = merged
                continue
            for some in np.split(same, range(TOGETHER, len(same), TOGETHER)):
                places = starts[some][:, None] + np.arange(size)
                found[places] = self._merged(found[places], keys[some])
        return self._ids(found, ends)

    def _ids(self, symbols: np.ndarray, ends: np.ndarray) -> list[bytes]:
        """Ids of the texts that end at the given places, with byte pieces for characters that are left."""
        left = symbols >= self.n
        characters_left = (symbols[left] - self.n).astype("<u4")
        sizes = (symbols >= 0).astype(np.int64)
        sizes[left] += np.searchsorted([0x80, 0x800, 0x10000], characters_left, side="right")
        ids = np.repeat(symbols, sizes)
        encoded = characters_left.tobytes().decode("utf-32-le").encode()
        ids[np.repeat(left, sizes)] = self.bytes[np.frombuffer(encoded, np.uint8)]
        ends = np.r_[0, np.cumsum(sizes)][ends].tolist()
        return [ids[a:b].astype("<u4").tobytes() for a, b in zip(ends, ends[1:])]

    def keys(self, text: str, n: int) -> np.ndarray:
        """The key of each of the n words of a text."""
        return mixed(np.arange(n, dtype=np.uint64) * np.uint64(STEP) ^ np.uint64(xxhash.xxh64_intdigest(text, self.seed)))


def characters(word: str) -> list[str]:
    return list(word.replace(SPACE, LITERAL_SPACE).replace(" ", SPACE))


@functools.lru_cache(maxsize=1)
def shared_encoder(model: bytes, dropout: float, seed: int) -> DropoutEncoder:
    """The encoder that a worker keeps from task to task."""
    return DropoutEncoder(model, dropout, seed)


def _model(df: DataFrame, model_path: str | None):
    """The model file has a fixed size; the driver reads it and sends it along."""
    with open(model_path or os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model"), "rb") as file:
        return df.sparkSession.sparkContext.broadcast(file.read())


def encode_with_dropout(df: DataFrame, dropout: float = 0.1, seed: int = 0, model_path: str | None = None) -> DataFrame:
    """``df`` with ``text`` replaced by ``ids``: piece ids as unsigned 32-bit numbers, lowest byte first."""
    model = _model(df, model_path)
    setup = lambda: (shared_encoder(model.value, dropout, seed),)
    return map_slices(df, ["text"], encoded_texts, "ids binary", setup)


def encoded_texts(columns: list[list], encoder: DropoutEncoder) -> tuple[list[bytes]]:
    ids: list[bytes] = []
    block, chars = [], 0
    for text in columns[0]:
        if chars + len(text or "") > BLOCK_CHARS:
            ids += encoder.texts(block)
            block, chars = [], 0
        block.append(text)
        chars += len(text or "")
    return (ids + encoder.texts(block),)


def piece_bytes(model: bytes) -> tuple[list[bytes]]:
    """What each id stands for, in UTF-8."""
    pieces = sentencepiece.SentencePieceProcessor(model_proto=model)
    names = [pieces.id_to_piece(k) for k in range(pieces.get_piece_size())]
    return ([bytes([int(name[3:5], 16)]) if pieces.is_byte(k) else name.replace(SPACE, " ").encode() for k, name in enumerate(names)],)


def decode_ids(ids: bytes | None, content: list[bytes]) -> tuple[str]:
    """The text without the space that encoding puts before the first word."""
    return (b"".join(map(content.__getitem__, np.frombuffer(ids or b"", "<u4").tolist()))[1:].decode(),)


def decode(df: DataFrame, model_path: str | None = None) -> DataFrame:
    """``df`` with ``ids`` replaced by ``text``."""
    model = _model(df, model_path)
    return map_rows(df, ["ids"], decode_ids, "text string", lambda: piece_bytes(model.value))
