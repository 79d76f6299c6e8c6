"""Stretches of minutes in which a word was used far more often than usual."""

from __future__ import annotations

import datetime as dt
import math
from collections.abc import Iterable, Iterator
from itertools import groupby, islice
from operator import itemgetter

import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from wordtide.sizing import bounded_broadcast

RUN = "word string, first_at long, last_at long, occurrences long, expected double, score double"
# Bursts handed back at a time.
ROWS = 10_000


def best_runs(series: Iterable[tuple[int, float, float, int]], penalty: float) -> list[tuple[int, int, int, float, float]]:
    """The disjoint runs with the largest total score less ``penalty`` each, on a tie those with the fewest minutes.

    ``series`` has, for each minute with the word and in order, the minute's number
    among all minutes, the occurrences expected before it and up to its end, and
    its occurrences. Runs begin and end at such minutes, as others only cost. One
    pass keeps the best choice with and without an open run, and no minutes.
    """
    closed, opened = (0.0, 0, None), None  # total, minus the minutes used, chain of runs
    start, last_at, last_after, upto = None, 0, 0.0, 0
    for at, before, after, n in series:
        gain = n * math.log(2) - (after - before)
        fresh = (closed[0] - penalty + gain, closed[1] - 1, closed[2])
        if opened is not None:
            longer = (opened[0] - (before - last_after) + gain, opened[1] - (at - last_at), opened[2])
        if opened is None or fresh[:2] > longer[:2]:
            opened, start = fresh, (at, before, upto)
        else:
            opened = longer
        last_at, last_after, upto = at, after, upto + n
        if opened[:2] > closed[:2]:
            closed = (opened[0], opened[1], (opened[2], start, (at, after, upto)))
    runs, chain = [], closed[2]
    while chain is not None:
        chain, (first, before, earlier), (last, after, upto) = chain
        n, expected = upto - earlier, after - before
        runs.append((first, last, n, expected, n * math.log(2) - expected))
    return runs[::-1]


def word_bursts(words: DataFrame, penalty: float = 5.0) -> DataFrame:
    """Each word's bursts, from ``word`` and ``timestamp`` of every occurrence.

    A minute's score is the occurrences times ln 2 less those expected from the
    word's total and the minute's share of all words. Minutes without any words are
    left out. A burst needs more than ``penalty`` / ln 2 occurrences, so all rarer
    words are dropped before their minutes are sorted; a word's minutes are one
    short row each, however often it occurs, and pass by without being gathered.
    """
    minute = F.floor(F.unix_seconds("timestamp") / 60)
    counts = words.groupBy("word", minute.alias("minute")).agg(F.count(F.lit(1)).alias("n"))
    minutes = counts.groupBy("minute").agg(F.sum("n").alias("all"))
    order = Window.orderBy("minute")  # one row per minute
    minutes = bounded_broadcast(minutes.select(
        "minute", F.row_number().over(order).alias("at"), F.sum("all").over(order).alias("upto"), "all",
        F.sum("all").over(Window.partitionBy()).alias("total")))
    often = counts.groupBy("word").agg(F.sum("n").alias("occurrences")).where(F.col("occurrences") * math.log(2) > penalty)
    share = F.col("occurrences") / F.col("total")
    series = (counts.join(often, "word").join(minutes, "minute")
              .select("word", F.col("at").cast("long").alias("at"), ((F.col("upto") - F.col("all")) * share).alias("before"),
                      (F.col("upto") * share).alias("after"), "n")
              .repartition("word").sortWithinPartitions("word", "at"))

    def runs(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        rows = (row for batch in batches for row in zip(*(column.to_pylist() for column in batch.columns), strict=True))
        schema = pa.schema([("word", pa.string()), *((c, pa.int64()) for c in ("first_at", "last_at", "occurrences")),
                            ("expected", pa.float64()), ("score", pa.float64())])
        found = ((word, *run) for word, of_word in groupby(rows, itemgetter(0)) for run in best_runs((row[1:] for row in of_word), penalty))
        while some := list(islice(found, ROWS)):
            yield pa.RecordBatch.from_pylist([dict(zip(schema.names, run, strict=True)) for run in some], schema=schema)

    def time_of(at: str, name: str) -> DataFrame:
        return minutes.select(F.col("at").cast("long").alias(at), F.timestamp_seconds(F.col("minute") * 60).alias(name))

    return (series.mapInArrow(runs, RUN).join(time_of("first_at", "first_minute"), "first_at").join(time_of("last_at", "last_minute"), "last_at")
            .select("word", "first_minute", "last_minute", "occurrences", "expected", "score"))


def producer_sessions(records: DataFrame, gap: dt.timedelta = dt.timedelta(minutes=5)) -> DataFrame:
    """Each producer's longest runs of records no more than ``gap`` apart, with their number and words.

    ``records`` has ``key`` (rows without one are left out), ``timestamp`` and
    ``words``. Records in the same stretch of one ``gap`` always share a session, so
    they are added up first; a busy producer leaves every task as few rows.
    """
    micros = gap // dt.timedelta(microseconds=1)
    stretch = F.floor(F.unix_micros("timestamp") / micros)
    parts = (records.where("key IS NOT NULL").groupBy("key", stretch.alias("stretch"))
             .agg(F.min("timestamp").alias("first"), F.max("timestamp").alias("last"), F.count(F.lit(1)).alias("records"), F.sum("words").alias("words")))
    order = Window.partitionBy("key").orderBy("stretch")
    opens = F.unix_micros("first") - F.unix_micros(F.lag("last").over(order)) > micros
    return (parts.withColumn("opens", F.coalesce(opens, F.lit(False)).cast("int")).withColumn("session", F.sum("opens").over(order))
            .groupBy("key", "session").agg(F.min("first").alias("session_start"), F.max("last").alias("session_end"),
                                           F.sum("records").alias("records"), F.sum("words").alias("words")).drop("session"))
