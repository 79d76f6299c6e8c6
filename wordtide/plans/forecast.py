"""How large the stream's state would grow under other watermark delays.

A (word, timestamp) key enters the state with the first batch that holds it and
leaves with the first batch whose watermark reaches its timestamp. Both batches
are found once per key, so the state's size over time is a running sum of keys
entering and leaving; no batch is compared with all keys.
"""

from __future__ import annotations

from collections.abc import Iterable

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from wordtide.operators.words import words_of
from wordtide.schemas import RECORD_KEY

DEFAULT_DELAYS_S = (2, 60, 600)
BATCH_SECONDS = 10
MINUTE_US = 60_000_000


def arrived_words(records: DataFrame, arrivals: DataFrame) -> DataFrame:
    """``batch``, ``timestamp``, ``word``: words by the ten-second interval in which their record first arrived.

    ``records`` holds each record once; those that never arrived are left out.
    """
    first = arrivals.groupBy(*RECORD_KEY).agg(F.min("received_at").alias("received_at"))
    batch = F.floor(F.unix_seconds("received_at") / BATCH_SECONDS) * BATCH_SECONDS
    return words_of(records.join(first, RECORD_KEY).withColumn("batch", batch), keep=("batch", "timestamp"))


def _closing(keys: DataFrame, marks: DataFrame) -> DataFrame:
    """``keys`` with ``closed``, the first batch whose latest word time reaches the key's ``due`` time, or null.

    Marks and keys are ordered within minutes of due time, and each minute knows
    the first mark after it, so no task holds more than a busy minute.
    """
    minute = F.floor(F.col("due") / MINUTE_US)
    rows = (keys.withColumn("mark", F.lit(None).cast("long"))
            .unionByName(marks.select(F.col("latest").alias("due"), F.col("batch").alias("mark")), allowMissingColumns=True)
            .withColumn("minute", minute))
    later = Window.orderBy(F.desc("minute")).rowsBetween(Window.unboundedPreceding, -1)
    minutes = (rows.groupBy("minute").agg(F.min("mark").alias("mark"))
               .select("minute", F.min("mark").over(later).alias("next_mark")))
    within = Window.partitionBy("minute").orderBy(F.desc("due"))  # equal times count as reached
    return (rows.withColumn("closed", F.min("mark").over(within)).where("mark IS NULL").join(minutes, "minute")
            .withColumn("closed", F.coalesce("closed", "next_mark")).select(*keys.columns, "closed"))


def state_sizes(words: DataFrame, delays_s: Iterable[int] = DEFAULT_DELAYS_S) -> DataFrame:
    """Per delay and batch: keys held while the batch runs (``peak_keys``) and after it (``live_keys``).

    ``words`` has ``batch`` (seconds), ``timestamp`` and ``word``. Keys are reduced
    to counts per first batch and timestamp before the delays multiply them.
    """
    per_batch = words.groupBy("batch").agg(F.max(F.unix_micros("timestamp")).alias("latest"))
    # One row per ten seconds: ordered in one task.
    marks = per_batch.select("batch", F.max("latest").over(Window.orderBy("batch")).alias("latest")).checkpoint()
    entering = (words.groupBy("word", "timestamp").agg(F.min("batch").alias("first"))
                .groupBy("first", "timestamp").agg(F.count(F.lit(1)).alias("n")))
    delays = F.array(*[F.lit(int(d)).cast("long") for d in delays_s])
    keys = entering.select("first", "n", "timestamp", F.explode(delays).alias("delay_s")).select(
        "first", "n", "delay_s", (F.unix_micros("timestamp") + F.col("delay_s") * 1_000_000).alias("due"))
    # A key that is overdue when it first comes enters and leaves with that batch, and isn't held.
    n, first, closed = F.col("n"), F.col("first"), F.col("closed")
    held = F.when(closed >= first, n).otherwise(0)
    changes = _closing(keys, marks).select("delay_s", F.inline(F.array(
        F.struct(first.alias("batch"), n.alias("change"), F.lit(0).cast("long").alias("leaving")),
        F.struct(F.when(closed.isNotNull(), F.greatest(first, closed)).alias("batch"), (-n).alias("change"),
                 held.cast("long").alias("leaving")))))
    sums = changes.where("batch IS NOT NULL").groupBy("delay_s", "batch").agg(
        F.sum("change").alias("change"), F.sum("leaving").alias("leaving"))
    running = Window.partitionBy("delay_s").orderBy("batch")
    live = F.sum(F.coalesce("change", F.lit(0))).over(running)
    return (
        marks.select("batch", F.explode(delays).alias("delay_s")).join(sums, ["delay_s", "batch"], "left")
        .withColumn("live_keys", live)
        .select("delay_s", F.timestamp_seconds("batch").alias("batch_start"),
                (F.col("live_keys") + F.coalesce("leaving", F.lit(0))).alias("peak_keys"), "live_keys")
    )
