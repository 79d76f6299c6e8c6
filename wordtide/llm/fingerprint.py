"""Document fingerprints of closed syncmers.

A run of ``k`` bytes is chosen if the smallest hash among its inner runs of ``s``
bytes lies at its first or last place. Whether a run is chosen depends on nothing
around it, so an unchanged passage keeps its anchors wherever it stands. The
fingerprint lists the anchors' hashes in the order of the text, and two texts are
alike as far as they share anchors in the same order.
"""

from __future__ import annotations

import base64
from bisect import bisect_left

import numpy as np
import pandas as pd
from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.types import DoubleType, StringType

from wordtide.llm.text import batches, mix, run_hashes, utf8

K, S = 32, 6


def _window_minimum(values: np.ndarray, width: int) -> np.ndarray:
    """The smallest of each ``width`` neighbouring values, by doubling windows."""
    least, reach = values, 1
    while 2 * reach <= width:
        least = np.minimum(least[:-reach], least[reach:])
        reach *= 2
    rest = width - reach
    return np.minimum(least[:len(least) - rest], least[rest:]) if rest else least


def anchors(texts: list[str], k: int = K, s: int = S) -> list[np.ndarray]:
    """Each text's anchors as rows of three bytes, in order, repeated ones once; a text without any is one anchor as a whole."""
    parts = [utf8(t) for t in texts]
    sizes = np.fromiter(map(len, parts), np.int64, len(parts))
    ends = np.cumsum(sizes)
    data = np.frombuffer(b"".join(parts), np.uint8)
    at, owner = np.zeros(0, np.int64), np.repeat(np.arange(len(parts)), sizes)
    if len(data) >= k:
        inner = mix(run_hashes(data, s))
        least = _window_minimum(inner, k - s + 1)
        at = np.flatnonzero((inner[:len(least)] == least) | (inner[k - s:] == least))
        at = at[at + k <= ends[owner[at]]]
    found = mix(run_hashes(data, k))[at] >> np.uint64(40) if len(at) else np.zeros(0, np.uint64)
    _, first = np.unique(owner[at].astype(np.uint64) << np.uint64(24) | found, return_index=True)
    first.sort()
    found, at = found[first], at[first]
    rows = found.astype("<u4").view(np.uint8).reshape(-1, 4)[:, :3]
    cuts = np.searchsorted(at, np.concatenate((ends - sizes, ends[-1:])))
    out = [rows[a:b] for a, b in zip(cuts[:-1], cuts[1:], strict=True)]
    for i in np.flatnonzero((np.diff(cuts) == 0) & (sizes > 0)).tolist():
        whole = mix(run_hashes(np.frombuffer(parts[i], np.uint8), len(parts[i])))[:1] >> np.uint64(40)
        out[i] = whole.astype("<u4").view(np.uint8).reshape(1, 4)[:, :3]
    return out


@F.pandas_udf(StringType())
def _fingerprint(series: pd.Series) -> pd.Series:
    return pd.Series([base64.b64encode(a.tobytes()).decode() for _, texts in batches(series.tolist()) for a in anchors(texts)],
                     dtype=object)


def fingerprint(text: Column) -> Column:
    """The text's fingerprint: four characters for each anchor; empty for a null or empty text."""
    return _fingerprint(text)


def shared_in_order(a: np.ndarray, b: np.ndarray) -> int:
    """Length of the longest run of common anchors that stand in the same order in both."""
    _, i, j = np.intersect1d(a, b, assume_unique=True, return_indices=True)
    tails: list[int] = []
    for x in j[np.argsort(i)].tolist():
        k = bisect_left(tails, x)
        tails[k:k + 1] = [x]
    return len(tails)


def _numbers(fingerprint_text: str) -> np.ndarray:
    raw = np.frombuffer(base64.b64decode(fingerprint_text), np.uint8).reshape(-1, 3).astype(np.uint32)
    return raw[:, 0] | raw[:, 1] << np.uint32(8) | raw[:, 2] << np.uint32(16)


@F.pandas_udf(DoubleType())
def _likeness(left: pd.Series, right: pd.Series) -> pd.Series:
    out = []
    for x, y in zip(left, right, strict=True):
        x, y = x or "", y or ""
        if x == y or not x or not y:
            out.append(float(x == y))
            continue
        a, b = _numbers(x), _numbers(y)
        out.append(2 * shared_in_order(a, b) / (len(a) + len(b)))
    return pd.Series(out, dtype=float)


def likeness(left: Column, right: Column) -> Column:
    """Twice the anchors shared in order over all anchors of both: 1 for equal fingerprints, 0 for unrelated texts.

    A null fingerprint counts as an empty one, which is like empty ones only.
    """
    return _likeness(left, right)
