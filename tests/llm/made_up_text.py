"""Texts made up for the tests."""

from __future__ import annotations

import random


def prose(seed: int, words: int, line: int = 12) -> str:
    """Invented prose in short lines; the same seed gives the same text."""
    rng = random.Random(seed)
    syllables = "an be co da en fi go ha in jo ka lo mi ne or pa re si ta un ve wo yu za th er st".split()
    found = ["".join(rng.choices(syllables, k=rng.choice((1, 2, 2, 3)))) for _ in range(words)]
    return "\n".join(" ".join(found[k : k + line]).capitalize() + "." for k in range(0, words, line))


def documents_with_copies() -> list[tuple[int, str]]:
    """Ids and texts: exact copies in other white space, near copies, and lines that many share."""
    rng = random.Random(9)
    shared = [prose(1000 + k, 12) for k in range(5)]
    rows = []
    for k in range(60):
        text = prose(k % 40, 150)
        if k % 3 == 0:
            text = text.replace("\n", " \n ")
        if k % 4 == 0:
            text = f"{shared[k % 5]}\n{text}\n  {shared[(k + 1) % 5].upper()}"
        if k % 7 == 0:
            text += " end"
        rows.append((rng.randrange(10**6) * 100 + k, text))
    return rows + [(1, ""), (2, " "), (3, "Äh"), (4, "äh")]
