"""Hashing words and shingles of many texts at once with numpy.

Texts are joined into one byte buffer, so the work per byte is a handful of
vector operations however short the texts are. A word is a run of letters and
digits in any script, lower-cased; everything else separates words. Hashes are
64-bit polynomials of the word's bytes and the same in every process.
"""

from __future__ import annotations

import ctypes
from collections.abc import Iterator, Sequence

import numpy as np
import pyarrow as pa

_BASE = np.uint64(0x9E3779B97F4A7C15)  # odd, so it has an inverse modulo 2**64
_STEP = np.uint64(0xD6E8FEB86659FD93)
_ONE = np.uint64(1)

# Bytes that belong to words: a-z, 0-9 and all bytes of non-ASCII characters.
_WORD_BYTE = np.zeros(256, bool)
_WORD_BYTE[ord("a"):ord("z") + 1] = True
_WORD_BYTE[ord("0"):ord("9") + 1] = True
_WORD_BYTE[128:] = True

_powers = np.ones(1, np.uint64)
_inverses = np.ones(1, np.uint64)


def _power_tables(n: int) -> tuple[np.ndarray, np.ndarray]:
    """base**i and base**-i for i < n, kept for the next call."""
    global _powers, _inverses
    if len(_powers) < n:
        inverse = pow(int(_BASE), -1, 1 << 64)
        for name, base in (("_powers", int(_BASE)), ("_inverses", inverse)):
            steps = np.full(n, base, np.uint64)
            steps[0] = 1
            globals()[name] = np.multiply.accumulate(steps)
    return _powers, _inverses


def mix(h: np.ndarray) -> np.ndarray:
    """Spread the entropy of 64-bit values over all their bits."""
    h = (h ^ (h >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    h = (h ^ (h >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return h ^ (h >> np.uint64(31))


def batches(texts: Sequence[str | None], max_chars: int = 1 << 19) -> Iterator[tuple[int, list[str]]]:
    """Consecutive texts (null: empty) in groups of about ``max_chars``; one longer text is its own group."""
    group, start, size = [], 0, 0
    for i, t in enumerate(texts):
        t = t if isinstance(t, str) else ""
        if group and size + len(t) > max_chars:
            yield start, group
            group, start, size = [], i, 0
        group.append(t)
        size += len(t)
    if group:
        yield start, group


def release_memory() -> None:
    """Give back what Arrow and the C library keep for reuse; Spark keeps the process waiting for its next task."""
    pa.default_memory_pool().release_unused()
    trim = getattr(ctypes.CDLL(None), "malloc_trim", None)  # glibc only
    if trim is not None:
        trim(0)


def utf8(text: str) -> bytes:
    return text.encode("utf-8", "replace")


def run_hashes(data: np.ndarray, width: int) -> np.ndarray:
    """Polynomial hashes of all runs of ``width`` bytes; the same bytes hash alike at any place."""
    powers, inverses = _power_tables(len(data) + 1)
    sums = np.zeros(len(data) + 1, np.uint64)
    np.cumsum((data + _ONE) * powers[:len(data)], out=sums[1:])
    return (sums[width:] - sums[:len(sums) - width]) * inverses[:len(sums) - width]


def word_hashes(texts: list[str]) -> tuple[np.ndarray, np.ndarray]:
    """Hashes of all words in order, and each text's first index into them (one more at the end)."""
    parts = [utf8(t.lower()) for t in texts]
    sizes = np.fromiter(map(len, parts), np.int64, len(parts)) + 1
    data = np.frombuffer(b"\n".join(parts) + b"\n", np.uint8)
    inside = _WORD_BYTE[data]
    edges = np.flatnonzero(inside[1:] != inside[:-1]) + 1
    if len(inside) and inside[0]:
        edges = np.concatenate(([0], edges))
    starts, ends = edges[0::2], edges[1::2]
    powers, inverses = _power_tables(len(data) + 1)
    sums = np.zeros(len(data) + 1, np.uint64)
    np.cumsum((data + _ONE) * powers[:len(data)], out=sums[1:])
    hashes = mix((sums[ends] - sums[starts]) * inverses[starts])
    return hashes, np.searchsorted(starts, np.concatenate(([0], np.cumsum(sizes))))


def shingle_hashes(texts: list[str], width: int = 5) -> tuple[np.ndarray, np.ndarray]:
    """Hashes of all runs of ``width`` words, and each text's first index into them.

    A text with fewer words has one shingle of all its words; a text without
    words has none.
    """
    words, first = word_hashes(texts)
    n_words = np.diff(first)
    count = np.where(n_words >= width, n_words - width + 1, np.minimum(n_words, 1))
    offsets = np.concatenate(([0], np.cumsum(count)))
    at = np.arange(offsets[-1]) - np.repeat(offsets[:-1] - first[:-1], count)
    length = np.repeat(np.minimum(n_words, width), count)
    padded = np.concatenate((words, np.zeros(width, np.uint64)))
    total = length.astype(np.uint64)
    for k in range(width):
        total = total * _STEP + np.where(k < length, padded[at + k], _ONE)
    return mix(total), offsets
