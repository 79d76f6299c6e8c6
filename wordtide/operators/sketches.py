"""Approximate word statistics with bounded memory per task."""

from __future__ import annotations

from collections.abc import Iterable, Iterator

import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from wordtide.schemas import RECORD_KEY

# Log2 of the distinct-count sketch's buckets; with 14 one standard error is about 0.8%.
DISTINCT_BUCKETS = 14


def distinct_words_per_minute(words: DataFrame, buckets: int = DISTINCT_BUCKETS) -> DataFrame:
    """Estimated distinct words per UTC minute of word time (whatever the session time zone).

    Each task keeps one HyperLogLog sketch of bounded size per minute and the
    sketches are merged after the shuffle, so a hot word or minute costs no
    more memory than a quiet one. A minute with few words is counted exactly,
    as the sketch then lists their 64-bit hashes.
    """
    return (
        words.select(F.timestamp_seconds(F.floor(F.unix_seconds("timestamp") / 60) * 60).alias("minute"), "word")
        .groupBy("minute")
        .agg(F.hll_sketch_estimate(F.hll_sketch_agg(F.xxhash64("word"), buckets)).alias("est_distinct"))
    )


# Counters kept per task by the frequent-words summary; the estimate of any word
# is at most N / (COUNTERS + 1) below its true count, N being all words.
COUNTERS = 2000


def _summaries(counters: int):
    """The per-task summary function.

    Everything it needs is defined inside it, so it travels to the Python
    workers by value and does not require this package to be installed there.
    """

    def compress(counts: pa.Table) -> pa.Table:
        """Misra-Gries step: subtract the (counters+1)-th largest count from all, keep the first ``counters``."""
        if counts.num_rows <= counters:
            return counts
        idx = pc.select_k_unstable(counts, k=counters + 1, sort_keys=[("n", "descending")])
        top = counts.take(idx).sort_by([("n", "descending")])
        cut = top.column("n")[counters].as_py()
        kept = top.slice(0, counters)
        n = pc.subtract(kept.column("n"), cut)
        return pa.table({"word": kept.column("word"), "n": n})

    def merge(a: pa.Table, b: pa.Table) -> pa.Table:
        summed = pa.concat_tables([a, b]).group_by("word").aggregate([("n", "sum")])
        return pa.table({"word": summed.column("word"), "n": summed.column("n_sum")})

    def summarize(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        counts = pa.table({"word": pa.array([], pa.string()), "n": pa.array([], pa.int64())})
        for batch in batches:
            vc = pc.value_counts(batch.column(0))
            counts = merge(counts, pa.table({"word": vc.field("values"), "n": vc.field("counts")}))
            if counts.num_rows > 4 * counters:
                counts = compress(counts)
        yield from compress(counts).to_batches()

    return summarize


def top_words(words: DataFrame, k: int = 100, counters: int = COUNTERS) -> DataFrame:
    """The k most frequent words with estimated counts, in memory bounded per task.

    Each task folds its words into a Misra-Gries summary of at most
    ``counters`` entries (mergeable summaries: the per-task under-estimates
    add up to at most N / (counters + 1)); only the summaries are shuffled and
    summed per word, and the top-k step keeps k rows per task. With the
    default 2000 counters every estimate is within 0.0005 N below the true
    count, so every word whose count beats the k-th largest by more than
    0.001 N is listed. Counters that fall to zero keep their word, so there are
    k rows whenever there are k distinct words.
    """
    summaries = words.select("word").mapInArrow(_summaries(max(counters, k)), "word string, n long")
    est = summaries.groupBy("word").agg(F.sum("n").alias("est_count"))
    return est.orderBy(F.col("est_count").desc(), F.col("word")).limit(k)


# Accuracy of the delay sketches: with 800 a rank is off by 0.4 % at most in 99 of 100 cases.
DELAY_K = 800
QUANTILES = (0.5, 0.9, 0.99, 0.999)


def delay_sketches(records: DataFrame, k: int = DELAY_K) -> DataFrame:
    """Per topic and landing hour, a sketch of the milliseconds between a record's timestamp and its first landing.

    ``sketch`` has a fixed size whatever the number of records, so the table can
    be kept and extended by the hours that land later.
    """
    first = records.groupBy(*RECORD_KEY).agg(F.min(F.struct("landed_at", "timestamp")).alias("r"))
    delay = F.unix_millis("r.landed_at") - F.unix_millis("r.timestamp")
    hour = F.timestamp_seconds(F.floor(F.unix_seconds("r.landed_at") / 3600) * 3600)
    return first.groupBy("topic", hour.alias("hour")).agg(F.kll_sketch_agg_bigint(delay, k).alias("sketch"))


def delay_quantiles(sketches: DataFrame, quantiles: Iterable[float] = QUANTILES, k: int = DELAY_K) -> DataFrame:
    """Per topic, the ``records`` and ``delay_ms`` at each ``quantile`` over all hours in ``sketches``, without their records."""
    merged = sketches.groupBy("topic").agg(F.kll_merge_agg_bigint("sketch", k).alias("sketch"))
    answers = [F.struct(F.lit(float(q)).alias("quantile"), F.kll_sketch_get_n_bigint("sketch").alias("records"),
                        F.kll_sketch_get_quantile_bigint("sketch", F.lit(float(q))).alias("delay_ms")) for q in quantiles]
    return merged.select("topic", F.inline(F.array(*answers)))


# Log2 of a vocabulary sketch's entries; sizes of unions are off by under 2 % in 95 of 100 cases.
VOCABULARY_ENTRIES = 14


def vocabulary_overlap(words: DataFrame, entries: int = VOCABULARY_ENTRIES) -> DataFrame:
    """For each UTC hour that follows one with words: estimated distinct words of it, shared with the hour before, new, and gone.

    Each hour's vocabulary is one sketch of bounded size, and sketches are
    compared instead of word lists. Vocabularies under 2**``entries`` words are exact.
    """
    hour = F.floor(F.unix_seconds("timestamp") / 3600)
    sketches = words.groupBy(hour.alias("h")).agg(F.theta_sketch_agg("word", entries).alias("now"))
    before = sketches.select((F.col("h") + 1).alias("h"), F.col("now").alias("before"))
    return sketches.join(before, "h").select(
        F.timestamp_seconds(F.col("h") * 3600).alias("hour"), F.theta_sketch_estimate("now").alias("words"),
        F.theta_sketch_estimate(F.theta_intersection("now", "before")).alias("shared"),
        F.theta_sketch_estimate(F.theta_difference("now", "before")).alias("new"),
        F.theta_sketch_estimate(F.theta_difference("before", "now")).alias("gone"))
