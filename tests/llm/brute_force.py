"""Plain Python versions of what the corpus operators compute, for comparison on small rows."""

from __future__ import annotations

import re


def ascii_lower(text: str) -> str:
    return re.sub("[A-Z]", lambda m: m[0].lower(), text)


def spaced_words(text: str | None) -> list[str]:
    return re.findall(r"[^\x20\x09-\x0D]+", text or "")


def shingles(text: str | None, length: int = 5) -> set[tuple[str, ...]]:
    words = spaced_words(ascii_lower(text or ""))
    if len(words) < length:
        return {tuple(words)} if words else set()
    return {tuple(words[i:i + length]) for i in range(len(words) - length + 1)}


def components(ids: list[int], linked) -> dict[int, int]:
    """The smallest id that each id is connected to."""
    parent = {i: i for i in ids}

    def root(i: int) -> int:
        while parent[i] != i:
            i = parent[i]
        return i

    for n, a in enumerate(ids):
        for b in ids[n + 1:]:
            if linked(a, b):
                x, y = sorted((root(a), root(b)))
                parent[y] = x
    return {i: root(i) for i in ids}
