"""Packing of a histogram of lengths into sequences of fixed size.

Works on counts per length only, so its cost depends on the sequence length
and not on the number of documents.
"""

from __future__ import annotations

from collections import Counter

import numpy as np

# Repeats of a pattern: the lengths in it, longest first, and how many sequences follow it.
Packed = list[tuple[tuple[int, ...], int]]


def length_patterns(counts: np.ndarray, size: int, most: int = 10, draws: int = 30_000) -> np.ndarray:
    """Patterns of up to ``most`` lengths that fill a sequence exactly, one per row, padded with zeros.

    Lengths are drawn as often as they occur in ``counts``, among those that
    still fit, and a pattern is closed by a length that fills it. The seed is
    fixed: the same histogram has the same patterns.
    """
    rng = np.random.default_rng(0)
    up_to = np.cumsum(counts).astype(float)  # pieces of at most each length
    free = np.full(draws, size)
    columns = []
    for k in range(most):
        drawn = np.searchsorted(up_to, rng.random(draws) * up_to[free], side="right")
        closing = (counts[free] > 0) & ((rng.random(draws) < 0.2) | (k == most - 1))
        drawn = np.where(closing, free, np.where(up_to[free] > 0, np.minimum(drawn, free), 0))
        free = free - drawn
        columns.append(drawn)
    full = np.stack(columns, 1)[free == 0]
    return np.unique(np.sort(full, 1)[:, ::-1], axis=0)


def fit_repeats(patterns: np.ndarray, counts: np.ndarray, rounds: int = 300) -> np.ndarray:
    """Non-negative repeats per pattern whose lengths add up to ``counts`` in the least-squares sense.

    Accelerated projected gradient steps; ``counts[0]`` is ignored.
    """
    width = patterns.shape[1]
    used = np.bincount(patterns.ravel(), minlength=len(counts))
    used[0] = 0
    # Scaling by how often a length occurs in the patterns bounds the step size by the pattern width.
    scale = 1 / np.maximum(used, 1)
    repeats = ahead = np.zeros(len(patterns))
    momentum = 1.0
    for _ in range(rounds):
        missing = counts - np.bincount(patterns.ravel(), np.repeat(ahead, width), len(counts))
        missing[0] = 0
        moved = np.maximum(0, ahead + (missing * scale)[patterns].sum(1) / width)
        following = (1 + np.sqrt(1 + 4 * momentum**2)) / 2
        ahead = moved + (momentum - 1) / following * (moved - repeats)
        repeats, momentum = moved, following
    return repeats


def best_fit(counts: np.ndarray, size: int) -> Packed:
    """Pack longest first, each length into the fullest sequences that still take it."""
    open_: dict[int, Counter] = {}  # free tokens: repeats by content
    for length in range(len(counts) - 1, 0, -1):
        left = int(counts[length])
        while left:
            free = min((f for f in open_ if f >= length), default=size)
            groups = open_.get(free) or Counter({(): left})
            content, there = next(iter(groups.items()))
            taken = min(left, there)
            groups[content] -= taken
            if not groups[content]:
                del groups[content]
            if not groups:
                open_.pop(free, None)
            open_.setdefault(free - length, Counter())[(*content, length)] += taken
            left -= taken
    return [(content, n) for groups in open_.values() for content, n in groups.items()]


def pack_lengths(counts: np.ndarray, size: int) -> Packed:
    """Patterns and their repeats that hold exactly ``counts[n]`` pieces of each length n up to ``size``."""
    left = np.array(counts, np.int64)
    packed: Packed = [((size,), int(left[size]))] if left[size] else []
    left[size] = 0
    patterns = length_patterns(left, size)
    if len(patterns):
        repeats = fit_repeats(patterns, left)
        for k in np.argsort(-repeats, kind="stable"):
            if repeats[k] <= 0:
                break
            content = Counter(patterns[k][patterns[k] > 0].tolist())
            n = min(int(np.ceil(repeats[k])), *(int(left[length]) // times for length, times in content.items()))
            if n > 0:
                packed.append((tuple(content.elements()), n))
                for length, times in content.items():
                    left[length] -= n * times
    return packed + best_fit(left, size)
