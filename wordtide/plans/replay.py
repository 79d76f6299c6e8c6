"""The word-count stream, computed as one batch plan over archived landings.

The streaming job runs one micro-batch per landing of the archive. Its result
depends only on the order of the landings: a batch drops a word timed at or
before the watermark, i.e. the latest word time of the earlier batches minus
the allowed delay, and after each batch every (word, timestamp) that gained
kept words emits its running count.

That rule is expressed here without running a stream:

1. ``batch_marks``: one row per landing with its latest word time and the
   watermark in force, by a running max over the landings. This table grows
   with the number of landings (one per ten minutes), not with the data; it is
   broadcast only after its size is checked.
2. ``kept_words``: each word joined to its landing's mark and kept or dropped,
   a map-side join with no shuffle of the words.
3. ``changelog``: kept words counted per (landing, word, timestamp), then a
   running sum over landings per (word, timestamp).

With ``lag=2`` the watermark is the one known a batch earlier, which is what a
continuous run of Spark's micro-batch engine applies to late rows.

Inputs are the subscribed archive records, copies included; each function
keeps every record's first landing itself. Pass ``deduplicated=True`` when the
input already holds each record once (the merged record table), which skips
the shuffle on record identity.
"""

from __future__ import annotations

from collections.abc import Iterable, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from wordtide.functions.rules import SINK_WORD_LIMIT, narrow_count, reject_reason
from wordtide.functions.ids import random_uuid
from wordtide.functions.text import decode_text, split_words
from wordtide.schemas import RECORD_KEY
from wordtide.sources.records import first_landings
from wordtide.sizing import bounded_broadcast

# Allowed lateness of the original job.
DEFAULT_DELAY_MS = 2000

# Lateness values offered when choosing a delay, in seconds.
DEFAULT_SWEEP_DELAYS_S = (0, 2, 10, 60, 600, 3600)

KEY = ["word", "timestamp"]

# Records whose words one task counts.
RECORDS_PER_TASK = 100_000


def _has_words(value: str = "value") -> Column:
    """True when a payload yields at least one word (not null, not only spaces)."""
    text = F.col(value).cast("string")
    return F.col(value).isNotNull() & ((F.octet_length(value) == 0) | (F.rtrim(text) != F.lit("")))


def _micros(ts: Column) -> Column:
    return F.unix_micros(ts)


def _firsts(records: DataFrame, deduplicated: bool) -> DataFrame:
    return records if deduplicated else first_landings(records)


def batch_marks(records: DataFrame, delay_ms: int = DEFAULT_DELAY_MS, lag: int = 1,
                deduplicated: bool = False) -> DataFrame:
    """Per landing: ``max_word_time``, ``prior_max`` (latest word time of the batches
    before it, lagged by ``lag``), ``watermark`` = prior_max - delay, and
    ``final_max`` (latest word time of all landings). Small and size-checked.

    ``records`` may hold archive copies: they are resolved here on narrow
    columns (identity, landing, time, has-words flag), never on payloads.
    """
    narrow = _firsts(records.select(*RECORD_KEY, "landed_at", "timestamp", _has_words().alias("has_words")),
                     deduplicated)
    per_batch = narrow.groupBy("landed_at").agg(
        F.max(F.when(F.col("has_words"), F.col("timestamp"))).alias("max_word_time"),
        F.count(F.lit(1)).alias("records"),
    )
    order = Window.orderBy("landed_at").rowsBetween(Window.unboundedPreceding, -lag)
    marks = (
        per_batch.withColumn("prior_max", F.max("max_word_time").over(order))
        .withColumn("final_max", F.max("max_word_time").over(Window.partitionBy()))
        .withColumn("watermark", F.timestamp_micros(_micros(F.col("prior_max")) - F.lit(delay_ms * 1000)))
    )
    return bounded_broadcast(marks)


def marked_words(records: DataFrame, marks: DataFrame, keep: Sequence[str] = ()) -> DataFrame:
    """Words with their landing, mark and ``kept`` flag (word time after the watermark)."""
    lines = records.join(marks.select("landed_at", "watermark", "prior_max", "final_max"), "landed_at")
    words = lines.select(
        *keep, "landed_at", "timestamp", "watermark", "prior_max", "final_max",
        F.explode(split_words(decode_text("value"))).alias("word"),
    )
    return words.withColumn(
        "kept", F.col("watermark").isNull() | (F.col("timestamp") > F.col("watermark"))
    )


def kept_words(records: DataFrame, delay_ms: int = DEFAULT_DELAY_MS, lag: int = 1,
               deduplicated: bool = False) -> DataFrame:
    marks = batch_marks(records, delay_ms, lag, deduplicated)
    return marked_words(_firsts(records, deduplicated), marks).where("kept")


def watermarked_counts(records: DataFrame, delay_ms: int = DEFAULT_DELAY_MS,
                       deduplicated: bool = False) -> DataFrame:
    """Final count per (word, timestamp) of the words that survive the watermark."""
    return kept_words(records, delay_ms, deduplicated=deduplicated).groupBy(*KEY).agg(F.count(F.lit(1)).alias("word_count"))


def changelog_from_kept(kept: DataFrame) -> DataFrame:
    """Running kept count of each (word, timestamp) after each landing that changed it.

    Words are counted per (word, timestamp, landing) with map-side combining
    first, so even a key holding a large share of all words leaves each task
    as one row; the running sum then sees at most one row per key and landing.
    """
    gained = kept.groupBy(*KEY, "landed_at").agg(F.count(F.lit(1)).alias("gained"))
    running = Window.partitionBy(*KEY).orderBy("landed_at").rowsBetween(Window.unboundedPreceding, 0)
    return gained.withColumn("word_count", F.sum("gained").over(running)).select(
        "landed_at", *KEY, "word_count", "gained"
    )


def changelog(records: DataFrame, delay_ms: int = DEFAULT_DELAY_MS, lag: int = 1,
              deduplicated: bool = False) -> DataFrame:
    """landed_at, word, timestamp, word_count: the update-mode change log of the stream."""
    return changelog_from_kept(kept_words(records, delay_ms, lag, deduplicated)).drop("gained")


def live_state(records: DataFrame, delay_ms: int = DEFAULT_DELAY_MS, deduplicated: bool = False) -> DataFrame:
    """Counts still held in state after the last batch: keys later than the final watermark."""
    marks = batch_marks(records, delay_ms, deduplicated=deduplicated)
    final_wm = F.timestamp_micros(_micros(F.col("final_max")) - F.lit(delay_ms * 1000))
    return (
        marked_words(_firsts(records, deduplicated), marks)
        .where(F.col("kept") & (F.col("timestamp") > final_wm))
        .groupBy(*KEY)
        .agg(F.count(F.lit(1)).alias("word_count"))
    )


def late_records(records: DataFrame, delay_ms: int = DEFAULT_DELAY_MS, deduplicated: bool = False) -> DataFrame:
    """Records whose words were dropped as late, with the watermark that dropped them.

    Works per record: all words of a record share its time, so they are kept or
    dropped together and no word rows are generated.
    """
    marks = batch_marks(records, delay_ms, deduplicated=deduplicated)
    lines = _firsts(records, deduplicated).join(marks.select("landed_at", "watermark"), "landed_at")
    n_words = F.size(F.coalesce(split_words(decode_text("value")), F.array().cast("array<string>")))
    return (
        lines.where(_has_words() & F.col("watermark").isNotNull() & (F.col("timestamp") <= F.col("watermark")))
        .select(
            *RECORD_KEY, "timestamp", "landed_at", "watermark",
            n_words.cast("long").alias("words_dropped"),
            ((_micros(F.col("watermark")) - _micros(F.col("timestamp"))) / 1000).cast("long").alias("lateness_ms"),
        )
    )


def batch_progress(records: DataFrame, delay_ms: int = DEFAULT_DELAY_MS, deduplicated: bool = False) -> DataFrame:
    """Per landing: records, words, dropped words, watermark, latest word time, emissions.

    One pass over the words: a record gives each of its words once, the first with
    the number of all, and a key emits in a landing when its words there were kept.
    The words are dealt into more partitions the more records there are, so that
    the keys of one task always fit its memory.
    """
    marks = batch_marks(records, delay_ms, deduplicated=deduplicated)
    parts = max(records.sparkSession.sparkContext.defaultParallelism,
                -(-(marks.agg(F.sum("records")).first()[0] or 0) // RECORDS_PER_TASK))
    lines = records if deduplicated else first_landings(records.repartition(parts, *RECORD_KEY))
    split = lines.join(marks.select("landed_at", "watermark"), "landed_at").select(
        "landed_at", "timestamp", (F.col("watermark").isNull() | (F.col("timestamp") > F.col("watermark"))).alias("kept"),
        split_words(decode_text("value")).alias("words"))
    words = split.select("landed_at", "timestamp", "kept", F.size("words").alias("all"), F.posexplode(F.array_distinct("words")).alias("at", "word"))
    per_key = (words.select("landed_at", *KEY, "kept", F.when(F.col("at") == 0, F.col("all")).otherwise(0).alias("n"))
               .repartition(parts, "landed_at", *KEY).groupBy("landed_at", *KEY, "kept").agg(F.sum("n").alias("n")))
    per_batch = per_key.groupBy("landed_at").agg(
        F.sum("n").alias("words"), F.sum(F.when(F.col("kept"), 0).otherwise(F.col("n"))).alias("dropped"),
        F.count_if("kept").alias("emissions"),
    )
    return (
        marks.select("landed_at", "records", "watermark", "max_word_time")
        .join(per_batch, "landed_at", "left")
        .select(
            "landed_at", F.col("records").cast("long").alias("records"),
            F.coalesce("words", F.lit(0)).cast("long").alias("words"),
            F.coalesce("dropped", F.lit(0)).cast("long").alias("dropped"),
            "watermark", "max_word_time",
            F.coalesce("emissions", F.lit(0)).cast("long").alias("emissions"),
        )
    )


def delay_sweep(records: DataFrame, delays_s: Iterable[int] = DEFAULT_SWEEP_DELAYS_S,
                deduplicated: bool = False) -> DataFrame:
    """Words kept and dropped, keys kept and change-log rows for each allowed lateness.

    A word's lateness against the latest word time of earlier landings does not
    depend on the delay: it is kept under delay d exactly when that lateness is
    below d. So one pass computes every delay at once with conditional sums,
    with no copy of the data per delay. Both aggregation levels combine on the
    map side before their shuffles.
    """
    delays = [int(d) for d in delays_s]
    marks = batch_marks(records, 0, deduplicated=deduplicated)
    words = marked_words(_firsts(records, deduplicated), marks).withColumn(
        "late_us",
        F.coalesce(_micros(F.col("prior_max")) - _micros(F.col("timestamp")), F.lit(-1).cast("long")),
    )
    per_gain = words.groupBy(*KEY, "landed_at").agg(
        F.count(F.lit(1)).alias("n"), F.min("late_us").alias("late_us"))
    per_key = per_gain.groupBy(*KEY).agg(
        F.min("late_us").alias("key_late_us"),
        F.sum("n").alias("n"),
        *[F.sum(F.when(F.col("late_us") < d * 1_000_000, F.col("n")).otherwise(0)).alias(f"kw{i}")
          for i, d in enumerate(delays)],
        *[F.sum(F.when(F.col("late_us") < d * 1_000_000, 1).otherwise(0)).alias(f"em{i}")
          for i, d in enumerate(delays)],
    )
    total = per_key.agg(
        F.sum("n").alias("n"),
        *[F.sum(f"kw{i}").alias(f"kw{i}") for i in range(len(delays))],
        *[F.sum(f"em{i}").alias(f"em{i}") for i in range(len(delays))],
        *[F.sum(F.when(F.col("key_late_us") < d * 1_000_000, 1).otherwise(0)).alias(f"kk{i}")
          for i, d in enumerate(delays)],
    )
    rows = F.array(*[
        F.struct(
            F.lit(d).cast("long").alias("delay_s"),
            F.coalesce(F.col(f"kw{i}"), F.lit(0)).cast("long").alias("kept_words"),
            F.coalesce(F.col("n") - F.col(f"kw{i}"), F.lit(0)).cast("long").alias("dropped_words"),
            F.coalesce(F.col(f"kk{i}"), F.lit(0)).cast("long").alias("kept_keys"),
            F.coalesce(F.col(f"em{i}"), F.lit(0)).cast("long").alias("emissions"),
        )
        for i, d in enumerate(delays)
    ])
    return total.select(F.inline(rows))


def emissions(records: DataFrame, delay_ms: int = DEFAULT_DELAY_MS, lag: int = 1,
              deduplicated: bool = False) -> DataFrame:
    """Change-log rows tagged with the sink's reject reason (null when accepted)."""
    log = changelog(records, delay_ms, lag, deduplicated)
    return log.withColumn("reason", reject_reason("word", narrow_count("word_count"), SINK_WORD_LIMIT))


def event_time_records(records: DataFrame, delay_ms: int = DEFAULT_DELAY_MS,
                       deduplicated: bool = False) -> DataFrame:
    """Accepted emissions as sink rows that keep event time: id, word, timestamp, word_count."""
    return emissions(records, delay_ms, deduplicated=deduplicated).where(F.col("reason").isNull()).select(
        random_uuid().alias("id"), "word", "timestamp", narrow_count("word_count").alias("word_count")
    )


def rejected_emissions(records: DataFrame, delay_ms: int = DEFAULT_DELAY_MS,
                       deduplicated: bool = False) -> DataFrame:
    """Emissions the sink cannot hold, with the reason: word, word_count (long), reason."""
    return emissions(records, delay_ms, deduplicated=deduplicated).where(F.col("reason").isNotNull()).select(
        "word", F.col("word_count").cast("long").alias("word_count"), "reason"
    )


def overcount_reconciliation(records: DataFrame, delay_ms: int = DEFAULT_DELAY_MS,
                             deduplicated: bool = False) -> DataFrame:
    """Per storable word: true kept occurrences against the sum of its logged running counts."""
    log = changelog_from_kept(kept_words(records, delay_ms, deduplicated=deduplicated))
    storable = (F.char_length("word") <= SINK_WORD_LIMIT) & (F.instr("word", "\u0000") == 0)
    return (
        log.where(storable)
        .groupBy("word")
        .agg(
            F.sum("gained").alias("true_count"),
            F.sum("word_count").alias("logged_sum"),
            F.count(F.lit(1)).alias("emissions"),
        )
        .withColumn("overcount", F.col("logged_sum") - F.col("true_count"))
    )
