"""A count table whose event-time ranges can be recounted and replaced.

Rows ``(word, timestamp, word_count)`` are stored as Parquet under
``hour=<hours since 1970 UTC>/run=<run stamp>``. A write never deletes: replacing a time
range writes a new run of every hour the range touches, carrying over the rows
of those hours that lie outside the range, and readers take the latest run of
each hour. A run also has one row without a word for every hour it covers, so an
hour without counts is replaced too. Rerunning a replacement writes the same rows
again, so the table reads the same. Old runs stay until a retention job removes them.
"""

from __future__ import annotations

import datetime as dt
import time

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from wordtide.sizing import bounded_broadcast

STORED = "word string, timestamp timestamp, word_count long, hour long, run long"

def hour_of(ts) -> F.Column:
    """Event hour as hours since 1970 UTC, the same in every session time zone."""
    return F.floor(F.unix_seconds(F.col(ts) if isinstance(ts, str) else ts) / 3600)


def _stamp() -> int:
    return time.time_ns() // 1000


def read_counts(spark: SparkSession, table_dir: str, hours: list[int] | None = None) -> DataFrame:
    """The table as it reads now: the latest run of every hour, or of ``hours`` alone, whose folders alone are read."""
    df = spark.read.schema(STORED).parquet(table_dir)
    if hours is not None:
        df = df.where(F.col("hour").isin(hours))
    latest = bounded_broadcast(df.groupBy("hour").agg(F.max("run").alias("run")))
    return df.join(latest, ["hour", "run"]).where("word IS NOT NULL").select("word", "timestamp", "word_count")


def write_counts(counts: DataFrame, table_dir: str, run: int | None = None, hours: list[int] | None = None,
                 in_order: bool = False) -> None:
    """Add ``counts`` as a new run of every hour they cover, and of ``hours`` even without counts.

    Rows are range-partitioned by (timestamp, word) first, so each task holds
    a contiguous stretch of time and writes into few hour folders, and a busy
    timestamp is still split across tasks by word. Counts that are ``in_order``
    of time already stay where they are.
    """
    rows = counts.select("word", "timestamp", "word_count")
    rows = (rows if in_order else rows.repartitionByRange("timestamp", "word")).withColumn("hour", hour_of("timestamp"))
    if hours:
        rows = rows.unionByName(counts.sparkSession.range(min(hours), max(hours) + 1).select(F.col("id").alias("hour"))
                                .where(F.col("hour").isin(hours)), allowMissingColumns=True)
    (rows.withColumn("run", F.lit(run or _stamp()).cast("long")).sortWithinPartitions("hour", "run", "timestamp", "word")
     .write.mode("append").option("compression", "zstd").partitionBy("hour", "run").parquet(table_dir))


def hours_between(start: dt.datetime, end: dt.datetime) -> list[int]:
    """Event hours (since 1970 UTC) that [start, end) touches; naive times are taken as UTC."""
    def epoch_hour(t: dt.datetime, ceil: bool) -> int:
        t = t if t.tzinfo else t.replace(tzinfo=dt.timezone.utc)
        s = t.timestamp()
        return int(-(-s // 3600)) if ceil else int(s // 3600)
    return list(range(epoch_hour(start, False), epoch_hour(end, True)))


def replace_range(spark: SparkSession, recount: DataFrame, table_dir: str,
                  start: dt.datetime, end: dt.datetime) -> None:
    """Make the table hold ``recount`` for [start, end) and keep every other row."""
    hours = hours_between(start, end)
    in_range = (F.col("timestamp") >= F.lit(start)) & (F.col("timestamp") < F.lit(end))
    current = read_counts(spark, table_dir, hours).where(~in_range)
    fresh = recount.where(in_range).select("word", "timestamp", "word_count")
    write_counts(current.unionByName(fresh), table_dir, hours=hours)
