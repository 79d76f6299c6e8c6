"""Bursts compared with a search over all choices of runs; all counts are made up for the test."""

import datetime as dt
import math
import random
from collections import Counter

import pytest

from wordtide.operators.bursts import best_runs, producer_sessions, word_bursts

T0 = dt.datetime(2024, 1, 1, tzinfo=dt.timezone.utc)
LN2 = math.log(2)


def _choices(n, start=0):
    """All sets of disjoint, separate runs of the minutes from ``start`` on."""
    yield []
    for first in range(start, n):
        for last in range(first, n):
            for rest in _choices(n, last + 1):
                yield [(first, last), *rest]


def _best(scores, penalty):
    """The best total and the fewest minutes that reach it, over every choice."""
    def value(runs):
        return round(sum(sum(scores[a:b + 1]) - penalty for a, b in runs), 9), -sum(b - a + 1 for a, b in runs)
    return max(value(runs) for runs in _choices(len(scores)))


@pytest.mark.parametrize("seed", range(40))
def test_best_runs_equal_every_choice(seed):
    rng = random.Random(seed)
    n, penalty = rng.randint(1, 8), rng.choice([0.5, 1.0, 3.0])
    counts = [rng.choice([0, 0, 1, 2, 6]) for _ in range(n)]
    expected = [rng.choice([0.2, 0.5, 1.5]) for _ in range(n)]
    upto = [sum(expected[:i]) for i in range(n + 1)]
    series = [(i, upto[i], upto[i + 1], c) for i, c in enumerate(counts) if c]
    runs = best_runs(series, penalty)
    total = sum(r[4] - penalty for r in runs), -sum(r[1] - r[0] + 1 for r in runs)
    assert total == pytest.approx(_best([c * LN2 - e for c, e in zip(counts, expected, strict=True)], penalty))
    assert all(r[2] == sum(counts[r[0]:r[1] + 1]) and r[3] == pytest.approx(sum(expected[r[0]:r[1] + 1])) for r in runs)
    assert all(a[1] < b[0] for a, b in zip(runs, runs[1:], strict=False))


def test_minutes_pass_by_without_being_gathered():
    minutes = ((i, float(i), i + 1.0, 20 if 3 <= i <= 5 else 1) for i in range(10))
    assert [r[:3] for r in best_runs(minutes, 5.0)] == [(3, 5, 60)]


def test_bursts_of_words(spark):
    rng = random.Random(3)
    said = [("calm", m) for m in range(60) for _ in range(10)] + [("news", m) for m in (20, 21, 23) for _ in range(9)] + [("news", 50), ("rare", 5)]
    said = [(w, m if m < 40 else m + 100) for w, m in said]  # a silent stretch, which is skipped
    rows = [(w, T0 + dt.timedelta(minutes=m, seconds=rng.randint(0, 59))) for w, m in said]
    found = word_bursts(spark.createDataFrame(rows, "word string, timestamp timestamp")).collect()
    per_minute, total = Counter(m for _, m in said), len(said)
    expected = 28 * sum(per_minute[m] for m in (20, 21, 22, 23)) / total
    assert [(r.word, r.first_minute.minute, r.last_minute.minute, r.occurrences) for r in found] == [("news", 20, 23, 27)]
    assert (found[0].expected, found[0].score) == pytest.approx((expected, 27 * LN2 - expected))


def test_sessions_end_after_a_longer_pause(spark):
    minutes = [0, 5, 9.99, 15, 20.01, 20.01, 40]
    rows = [(b"k", T0 + dt.timedelta(minutes=m), 2) for m in minutes] + [(b"", T0, 0), (None, T0, 1)]
    found = producer_sessions(spark.createDataFrame(rows, "key binary, timestamp timestamp, words long")).collect()
    got = sorted((bytes(r.key), r.session_start.minute, r.session_end.minute, r.records, r.words) for r in found)
    assert got == [(b"", 0, 0, 1, 0), (b"k", 0, 9, 3, 6), (b"k", 15, 15, 1, 2), (b"k", 20, 20, 2, 4), (b"k", 40, 40, 1, 2)]
