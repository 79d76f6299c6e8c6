"""Small archives built by the tests; all text is made up for the tests."""

from __future__ import annotations

import datetime as dt

from wordtide.schemas import ARCHIVED_RECORD

BASE = dt.datetime(2024, 1, 1, tzinfo=dt.timezone.utc)
LANDING0 = dt.datetime(2024, 1, 1, 1, 0, tzinfo=dt.timezone.utc)


def utc(t: dt.datetime) -> dt.datetime:
    """A timestamp collected from Spark (naive, UTC) as an aware UTC datetime."""
    return t if t.tzinfo else t.replace(tzinfo=dt.timezone.utc)


def at(seconds: float) -> dt.datetime:
    return BASE + dt.timedelta(seconds=seconds)


def landing(i: int) -> dt.datetime:
    return LANDING0 + dt.timedelta(minutes=10 * i)


# Late rows and eviction: per slice, the messages (text, seconds after BASE).
SLICES = [
    [("a a b", 10)],
    [("a", 10), ("c", 11)],
    [("d", 20)],
    [("a", 10)],
    [("a", 10), ("e", 18), ("f", 19)],
    [("d", 20)],
]

# Change log under the rule "drop by the watermark of all earlier batches".
CHANGELOG = [
    (0, "a", 10, 2), (0, "b", 10, 1),
    (1, "a", 10, 3), (1, "c", 11, 1),
    (2, "d", 20, 1),
    (4, "f", 19, 1),
    (5, "d", 20, 2),
]
# Under the watermark known one batch earlier, slice 3 still counts its "a".
LAGGED_CHANGELOG = sorted(CHANGELOG + [(3, "a", 10, 4)])


def slice_rows(topic: str = "chat-in-0") -> list[tuple]:
    rows, offset = [], 0
    for i, msgs in enumerate(SLICES):
        for text, sec in msgs:
            rows.append((topic, 0, offset, None, text.encode(), at(sec), 0, landing(i)))
            offset += 1
    return rows


def archive_df(spark, rows):
    return spark.createDataFrame(rows, ARCHIVED_RECORD)
