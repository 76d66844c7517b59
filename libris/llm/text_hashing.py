"""Vectorized hashing of words, for functions that run inside Spark tasks.

Words are runs of bytes between ASCII white space, A-Z in lower case. Their 64-bit hashes come
from running sums over the bytes of many texts at once, not from a loop over words.
"""

from __future__ import annotations

from collections.abc import Iterator, Sequence

import numpy as np

_BASE = 0x9E3779B97F4A7C15
_INVERSE = pow(_BASE, -1, 1 << 64)
_BYTE_CODES = np.random.default_rng(20).integers(1, 1 << 63, 256, dtype=np.uint64)
_IS_SPACE = np.zeros(256, bool)
_IS_SPACE[[9, 10, 11, 12, 13, 32]] = True

#: Bytes of text hashed at once; a longer text is hashed alone.
CHUNK_BYTES = 1 << 20


def mix(values: np.ndarray) -> np.ndarray:
    """Scramble 64-bit integers (the finalizer of SplitMix64)."""
    z = values + np.uint64(_BASE)
    z = (z ^ (z >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    z = (z ^ (z >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return z ^ (z >> np.uint64(31))


_powers: dict[int, np.ndarray] = {}


def _power_table(base: int, length: int) -> np.ndarray:
    table = _powers.get(base)
    if table is None or len(table) < length:
        table = np.full(max(length, CHUNK_BYTES + 2), base, np.uint64)
        table[0] = 1
        table = np.multiply.accumulate(table)
        if len(table) <= 4 * CHUNK_BYTES:
            _powers[base] = table
    return table


def word_hashes(texts: Sequence[bytes]) -> tuple[np.ndarray, np.ndarray]:
    """Hashes of all words of the texts in order, and where each text's words begin.

    The second array has one entry more than there are texts, so text ``i`` has the words
    ``hashes[bounds[i]:bounds[i + 1]]``.
    """
    data = np.frombuffer(b" " + b" ".join(texts).lower() + b" ", np.uint8)
    space = _IS_SPACE[data]
    edges = np.flatnonzero(space[1:] != space[:-1]) + 1
    starts, ends = edges[::2], edges[1::2]
    sums = np.zeros(len(data) + 1, np.uint64)
    np.cumsum(_BYTE_CODES[data] * _power_table(_BASE, len(data))[:len(data)], out=sums[1:])
    hashes = mix((sums[ends] - sums[starts]) * _power_table(_INVERSE, len(data))[starts])
    lengths = np.fromiter(map(len, texts), np.int64, len(texts))
    text_starts = np.concatenate([[0], np.cumsum(lengths + 1)]) + 1
    return hashes, np.searchsorted(starts, text_starts)


def chunks(texts: Sequence[str | None]) -> Iterator[tuple[int, list[bytes]]]:
    """The texts as bytes (null as empty), in runs of about ``CHUNK_BYTES``, with their offset."""
    first, held, size = 0, [], 0
    for i, text in enumerate(texts):
        held.append(text.encode("utf-8", "surrogatepass") if text else b"")
        size += len(held[-1])
        if size >= CHUNK_BYTES:
            yield first, held
            first, held, size = i + 1, [], 0
    if held:
        yield first, held


def _salts(length: int) -> np.ndarray:
    return mix(np.arange(1, length + 1, dtype=np.uint64)) | np.uint64(1)


def run_hashes(hashes: np.ndarray, length: int) -> np.ndarray:
    """One hash for every run of ``length`` neighbouring words."""
    runs = np.zeros(max(len(hashes) - length + 1, 0), np.uint64)
    for i, salt in enumerate(_salts(length)):
        runs += hashes[i:i + len(runs)] * salt
    return mix(runs)


def shingle_sets(texts: Sequence[bytes], length: int) -> list[np.ndarray]:
    """Per text the sorted distinct hashes of its runs of ``length`` words.

    A text with fewer words is one run as a whole; one without words has none.
    """
    hashes, bounds = word_hashes(texts)
    runs, salts, out = run_hashes(hashes, length), _salts(length), []
    for a, b in zip(bounds[:-1], bounds[1:]):
        if b - a >= length:
            out.append(np.unique(runs[a:b - length + 1]))
        else:
            whole = (hashes[a:b] * salts[:b - a]).sum(dtype=np.uint64) + np.uint64(b - a)
            out.append(mix(np.array([whole], np.uint64)) if b > a else np.zeros(0, np.uint64))
    return out


def word_sets(texts: Sequence[bytes]) -> tuple[np.ndarray, np.ndarray]:
    """The distinct words of each text as sorted hashes, and where each text's words begin."""
    hashes, bounds = word_hashes(texts)
    # The fewer bytes a text's number has, the faster it is sorted.
    numbers = np.arange(len(texts), dtype=np.min_scalar_type(len(texts)))
    hashes, owner = run_hashes(hashes, 1), np.repeat(numbers, np.diff(bounds))
    order = np.argsort(hashes)
    order = order[np.argsort(owner[order], kind="stable")]
    hashes, owner = hashes[order], owner[order]
    new = np.ones(len(hashes), bool)
    new[1:] = (hashes[1:] != hashes[:-1]) | (owner[1:] != owner[:-1])
    return hashes[new], np.searchsorted(owner[new], np.arange(len(texts) + 1))
