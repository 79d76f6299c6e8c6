"""From log records to word counts.

``records -> decode_payload -> split/explode -> count_words``: each step is a
projection or a generator except the count, a partial plus final hash
aggregate with one shuffle on (word, timestamp). The same functions serve the
streaming job, which adds a watermark ahead of the count.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from wordtide.functions.text import decode_text, split_words, word_rows
from wordtide.schemas import RECORD_KEY
from wordtide.sizing import bounded_broadcast
from wordtide.sources.records import first_landings


def decode_payload(records: DataFrame, keep: tuple[str, ...] = tuple(RECORD_KEY)) -> DataFrame:
    """The payload as text plus the record time; ``keep`` names identity columns to carry."""
    return records.select(*keep, decode_text("value").alias("value"), "timestamp")


def split_messages(records: DataFrame) -> DataFrame:
    """Per record, its words in order and how many; a null payload gives [] and 0."""
    words = F.coalesce(split_words(decode_text("value")), F.array().cast("array<string>"))
    return records.select(*RECORD_KEY, words.alias("words")).withColumn(
        "n_words", F.size("words").cast("int")
    )


def explode_words(records: DataFrame) -> DataFrame:
    """One row per word with its place in the message and the record time."""
    lines = decode_payload(records)
    return word_rows(lines, keep=(*RECORD_KEY, "timestamp"), with_pos=True).select(
        *RECORD_KEY, "pos", "word", "timestamp"
    )


def words_of(records: DataFrame, keep: tuple[str, ...] = ("timestamp",)) -> DataFrame:
    """Just (keep..., word) per word: the narrow input of every count."""
    return word_rows(records.select(*keep, decode_text("value").alias("value")), keep=keep)


def count_words(words: DataFrame) -> DataFrame:
    """Occurrences per exact (word, timestamp); no time window, no late-row drop."""
    return words.groupBy("word", "timestamp").agg(F.count(F.lit(1)).alias("word_count"))


def count_records(copies: DataFrame, busy: int = 100_000) -> DataFrame:
    """``count_words`` of archived records, each counted once, with the counts in order of time.

    Messages are brought together by timestamp and split there, since their words
    would take several times the room on the way. Timestamps with more than
    ``busy`` copies are counted by word, so that none fills a task.
    """
    often = bounded_broadcast(copies.groupBy("timestamp").count().where(F.col("count") > busy).select("timestamp"))
    records = first_landings(copies).select("timestamp", "value")
    if often.isEmpty():
        return count_words(words_of(records.repartitionByRange("timestamp")))
    rest = records.join(often, "timestamp", "left_anti").repartitionByRange("timestamp")
    return count_words(words_of(rest)).unionByName(count_words(words_of(records.join(often, "timestamp", "left_semi"))))


def word_totals(counts: DataFrame) -> DataFrame:
    """All-time totals per word from per-timestamp counts.

    Aggregating the (word, timestamp) counts again keeps the distinct-timestamp
    count a plain aggregate, and the hot words are pre-combined on the map side.
    """
    return counts.groupBy("word").agg(
        F.sum("word_count").alias("occurrences"),
        F.count(F.lit(1)).alias("timestamps"),
        F.min("timestamp").alias("first_seen"),
        F.max("timestamp").alias("last_seen"),
    )


def in_time_range(records: DataFrame, start, end) -> DataFrame:
    """Records with start <= timestamp < end, however late they landed."""
    return records.where((F.col("timestamp") >= F.lit(start)) & (F.col("timestamp") < F.lit(end)))
