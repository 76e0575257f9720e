"""Alignment of two token streams of one text, in fragments that can be put together in any grouping.

A token is a number: the byte offset of its end, and its id in the last ID_BITS bits.
Offsets where tokens of both streams end cut the text into groups. A fragment covers a
range of the text, which may end elsewhere for each stream: up to its first common end it
is open to the left, behind its last one open to the right, and between them are
closed groups. Joining the open ends of two neighbours closes the groups between
them, and it doesn't matter which neighbours are joined first.
"""

from __future__ import annotations

from typing import NamedTuple

import numpy as np

ID_BITS = 24
NO_TOKENS = np.zeros(0, np.int64)


class Fragment(NamedTuple):
    """Open tokens of both streams at either side, and the closed groups between as text and links.

    ``closed`` has each group as "ids|ids;", ids joined by commas. A link is the
    id of the first stream shifted by 32 bits and that of the second, for the two tokens that
    end a group. Without a common end all tokens are in ``left``, and ``right`` is null.
    """

    left_a: np.ndarray
    left_b: np.ndarray
    closed: str
    links: np.ndarray
    right_a: np.ndarray | None
    right_b: np.ndarray | None


# The empty text, and the start of a document, where both streams have an end.
NOTHING = Fragment(NO_TOKENS, NO_TOKENS, "", NO_TOKENS, None, None)
START = Fragment(NO_TOKENS, NO_TOKENS, "", NO_TOKENS, NO_TOKENS, NO_TOKENS)


class GroupWriter:
    """Writes groups of ids below ``size`` as text."""

    def __init__(self, size: int):
        self.words = [f"{k}{mark}" for k in range(size) for mark in ",|;"]

    def text(self, a: np.ndarray, b: np.ndarray, ends_a: np.ndarray, ends_b: np.ndarray) -> str:
        """The groups that end with the tokens of these indexes."""
        words = np.empty(len(a) + len(b), np.int64)
        marked_a, marked_b = ids(a) * 3, ids(b) * 3
        marked_a[ends_a] += 1
        marked_b[ends_b] += 2
        words[np.arange(len(a)) + np.repeat(np.r_[0, ends_b[:-1] + 1], np.diff(ends_a, prepend=-1))] = marked_a
        words[np.arange(len(b)) + np.repeat(ends_a + 1, np.diff(ends_b, prepend=-1))] = marked_b
        return "".join(map(self.words.__getitem__, words.tolist()))

    def fragment(self, a: np.ndarray, b: np.ndarray, at_end: bool = False) -> Fragment:
        """The fragment of these tokens; ``at_end`` if a common end is right before them."""
        stops_a, stops_b = a >> ID_BITS, b >> ID_BITS
        near = np.searchsorted(stops_b, stops_a)
        ends_a = np.flatnonzero(np.r_[stops_b, -1][near] == stops_a)
        ends_b = near[ends_a]
        if not len(ends_a):
            return Fragment(NO_TOKENS, NO_TOKENS, "", NO_TOKENS, a, b) if at_end else Fragment(a, b, "", NO_TOKENS, None, None)
        first_a, first_b = (0, 0) if at_end else (ends_a[0] + 1, ends_b[0] + 1)
        last_a, last_b = ends_a[-1] + 1, ends_b[-1] + 1
        if not at_end:
            ends_a, ends_b = ends_a[1:], ends_b[1:]
        closed, links = "", NO_TOKENS
        if len(ends_a):
            closed = self.text(a[first_a:last_a], b[first_b:last_b], ends_a - first_a, ends_b - first_b)
            links = ids(a[ends_a]) << 32 | ids(b[ends_b])
        return Fragment(a[:first_a], b[:first_b], closed, links, a[last_a:], b[last_b:])

    def joined(self, before: Fragment, after: Fragment) -> Fragment:
        """The fragment of two neighbouring ranges."""
        is_cut = before.right_a is not None
        open_a, open_b = (before.right_a, before.right_b) if is_cut else (before.left_a, before.left_b)
        between = self.fragment(np.r_[open_a, after.left_a], np.r_[open_b, after.left_b], at_end=is_cut)
        left = before if is_cut else between
        right = between if after.right_a is None else after
        return Fragment(
            left.left_a,
            left.left_b,
            before.closed + between.closed + after.closed,
            np.concatenate([before.links, between.links, after.links]),
            right.right_a,
            right.right_b,
        )


def ids(tokens: np.ndarray) -> np.ndarray:
    return tokens & ((1 << ID_BITS) - 1)
