"""Ready-to-run jobs over a folder of tables.

Each job takes a ``SparkSession`` and the folder holding the tables as
``<name>.parquet`` (``topic_records``, ``producer_files``, ``word_count_log``,
``committed_offsets``, ``consumer_groups``) and returns a lazy DataFrame.
Parameters default to the main consumer group's settings.
"""

from __future__ import annotations

import datetime as dt
from collections.abc import Iterable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from wordtide.functions.text import word_rows
from wordtide.operators import archive, bursts, delivery, offsets, records as recs, sinklog, sketches, vocabulary, words
from wordtide.plans import forecast, replay
from wordtide.sinks import counts, erasure
from wordtide.sources import files
from wordtide.session import fresh_dir
from wordtide.sources.records import DEFAULT_TOPICS, first_landings, read_archive, subscribe

UTC = dt.timezone.utc
DEFAULT_BACKFILL_START = dt.datetime(2026, 3, 2, 1, 0, tzinfo=UTC)
DEFAULT_BACKFILL_END = dt.datetime(2026, 3, 2, 2, 0, tzinfo=UTC)


def table(spark: SparkSession, tables: str, name: str) -> DataFrame:
    """The table ``name`` of the folder, as Parquet."""
    return spark.read.parquet(f"{tables.rstrip('/')}/{name}.parquet")


def archive_records(spark: SparkSession, tables: str, **options: str) -> DataFrame:
    """The record archive (all topics, copies included) in the archive schema."""
    return read_archive(spark, f"{tables.rstrip('/')}/topic_records.parquet", **options)


def subscribed(spark: SparkSession, tables: str, topics: str | Iterable[str] = DEFAULT_TOPICS) -> DataFrame:
    """Records of ``topics``, each (topic, partition, offset) once, earliest landing first."""
    return first_landings(subscribed_copies(spark, tables, topics))


def subscribed_copies(spark: SparkSession, tables: str, topics: str | Iterable[str] = DEFAULT_TOPICS) -> DataFrame:
    """Archived records of ``topics``, archive copies included."""
    return subscribe(archive_records(spark, tables), topics)


# --- sources -------------------------------------------------------------------------------------

def source_topics(spark: SparkSession, tables: str, topics=DEFAULT_TOPICS, **options: str) -> DataFrame:
    """What a subscriber of ``topics`` receives: each record once with its log columns unchanged.

    Extra ``options`` go to the Parquet reader.
    """
    return first_landings(subscribe(archive_records(spark, tables, **options), topics)).select(
        "topic", "partition", "offset", "key", "value", "timestamp", "timestampType")


def source_text_lines(spark: SparkSession, tables: str) -> DataFrame:
    """Every line of every producer file as a text message on the file's topic, timed at its upload."""
    return files.file_lines(files.read_producer_files(spark, f"{tables.rstrip('/')}/producer_files.parquet"))


def text_file_to_topic(spark: SparkSession, tables: str, folder: str | None = None) -> DataFrame:
    """Producer-file lines sent as messages into a record folder partitioned by topic.

    Writes to ``folder`` (a new folder under the checkpoint folder by default)
    and returns the messages read back from it.
    """
    folder = folder or fresh_dir(spark, "topic-messages")
    msgs = files.file_messages(files.read_producer_files(spark, f"{tables.rstrip('/')}/producer_files.parquet"))
    files.write_topic_folder(msgs, folder)
    return spark.read.schema(msgs.schema).parquet(folder).select("file_id", "line_no", "topic", "value", "timestamp")


# --- text and counts -----------------------------------------------------------------------------

def decode_payload(spark: SparkSession, tables: str, topics=DEFAULT_TOPICS) -> DataFrame:
    """Each subscribed record's payload as text (malformed bytes repaired) with its time and identity."""
    return words.decode_payload(subscribed(spark, tables, topics))


def split_words(spark: SparkSession, tables: str, topics=DEFAULT_TOPICS) -> DataFrame:
    """Each subscribed record's words in order, as the job's tokenizer splits them, and their number."""
    return words.split_messages(subscribed(spark, tables, topics))


def explode_words(spark: SparkSession, tables: str, topics=DEFAULT_TOPICS) -> DataFrame:
    """One row per word of each subscribed record, with its place in the message and the record time."""
    return words.explode_words(subscribed(spark, tables, topics))


def count_words(spark: SparkSession, tables: str, topics=DEFAULT_TOPICS) -> DataFrame:
    """How often each word occurs at each exact timestamp over the subscribed topics; nothing dropped as late."""
    return words.count_words(words.words_of(subscribed(spark, tables, topics)))


def word_totals(spark: SparkSession, tables: str, topics=DEFAULT_TOPICS) -> DataFrame:
    """All-time occurrences per word, how many distinct timestamps it has, and its first and last."""
    return words.word_totals(count_words(spark, tables, topics))


def file_messages_word_counts(spark: SparkSession, tables: str, topics=DEFAULT_TOPICS) -> DataFrame:
    """Producer files of ``topics`` split into line messages, then counted per word and upload time."""
    pf = files.topic_files(files.read_producer_files(spark, f"{tables.rstrip('/')}/producer_files.parquet"), topics)
    return words.count_words(word_rows(files.file_lines(pf)))


def backfill_counts(spark: SparkSession, tables: str, start=DEFAULT_BACKFILL_START,
                    end=DEFAULT_BACKFILL_END, topics=DEFAULT_TOPICS) -> DataFrame:
    """Recount of the words timed in [start, end), however late their records landed.

    The time filter is pushed into the Parquet scan and applied before the
    copies are de-duplicated; a record's copies share its timestamp.
    """
    rng = words.in_time_range(subscribe(archive_records(spark, tables), topics), start, end)
    return words.count_words(words.words_of(first_landings(rng)))


def backfill_time_range(spark: SparkSession, tables: str, count_table: str | None = None,
                        start=DEFAULT_BACKFILL_START, end=DEFAULT_BACKFILL_END,
                        topics=DEFAULT_TOPICS) -> DataFrame:
    """Recount [start, end) and replace that range in the count table; returns the range as stored.

    Without ``count_table``, a new table under the checkpoint folder is first
    filled with the counts of every timestamp.
    """
    if count_table is None:
        count_table = fresh_dir(spark, "count-table")
        counts.write_counts(count_words(spark, tables, topics), count_table)
    counts.replace_range(spark, backfill_counts(spark, tables, start, end, topics), count_table, start, end)
    stored = counts.read_counts(spark, count_table, counts.hours_between(start, end))
    return stored.where((F.col("timestamp") >= F.lit(start)) & (F.col("timestamp") < F.lit(end)))


def producer_erasure(spark: SparkSession, tables: str, keys=(b"hub-0000-7c1e",), archive_table: str | None = None,
                     count_table: str | None = None, topics=DEFAULT_TOPICS) -> DataFrame:
    """Erase producers from an archive table and a count table; returns the counts that changed.

    Tables that aren't given are first filled from the record archive, in new
    folders under the checkpoint folder.
    """
    if archive_table is None:
        archive_table = fresh_dir(spark, "archive-table")
        erasure.write_archive(archive_records(spark, tables), archive_table)
    if count_table is None:
        count_table = fresh_dir(spark, "count-table")
        counts.write_counts(words.count_records(subscribed_copies(spark, tables, topics)), count_table, in_order=True)
    return erasure.erase_producers(spark, keys, archive_table, count_table, topics)


# --- sink shaping --------------------------------------------------------------------------------

def to_records(spark: SparkSession, tables: str, topics=DEFAULT_TOPICS) -> DataFrame:
    """Counts shaped for the sink table: fresh version-4 id, word, count narrowed to 32 bits (null if it overflows)."""
    return recs.to_records(count_words(spark, tables, topics))


def reject_invalid_rows(spark: SparkSession, tables: str, outputs: str | None = None,
                        topics=DEFAULT_TOPICS) -> DataFrame:
    """Shaped records with the reason the sink table would reject each (null when accepted).

    Accepted and rejected rows are delivered by one run as two outputs,
    ``<outputs>/accepted=true`` and ``<outputs>/accepted=false`` (a new folder
    under the checkpoint folder by default), ready for the sink write and the
    quarantine; the result is read back from both.
    """
    outputs = outputs or fresh_dir(spark, "shaped-records")
    judged = recs.with_reject_reason(to_records(spark, tables, topics))
    judged.withColumn("accepted", F.col("reason").isNull()).write.partitionBy("accepted").parquet(outputs)
    return spark.read.schema(judged.schema).parquet(outputs).select("word", "word_count", "reason")


# --- sketches ------------------------------------------------------------------------------------

def approx_top_words(spark: SparkSession, tables: str, k: int = 100, topics=DEFAULT_TOPICS) -> DataFrame:
    """The ``k`` most frequent words over the subscribed topics with their counts."""
    return sketches.top_words(words.words_of(subscribed(spark, tables, topics), keep=()), k)


def approx_distinct_words_per_minute(spark: SparkSession, tables: str, topics=DEFAULT_TOPICS) -> DataFrame:
    """Estimated distinct words per UTC minute of word time, from fixed-size sketches."""
    return sketches.distinct_words_per_minute(words.words_of(subscribed(spark, tables, topics)))


def arrival_delay_quantiles(spark: SparkSession, tables: str, sketches_dir: str | None = None, quantiles=sketches.QUANTILES) -> DataFrame:
    """Per topic, the delay between timestamp and landing that given shares of the records stay within.

    Hourly sketches are stored in ``sketches_dir`` (a new folder under the
    checkpoint folder by default), from which any range of hours can be answered later.
    """
    sketches_dir = sketches_dir or fresh_dir(spark, "delay-sketches")
    sketches.delay_sketches(archive_records(spark, tables)).write.mode("append").parquet(sketches_dir)
    return sketches.delay_quantiles(spark.read.parquet(sketches_dir), quantiles)


def vocabulary_overlap(spark: SparkSession, tables: str, topics=DEFAULT_TOPICS) -> DataFrame:
    """For each hour, how many of its words the hour before had, how many are new, and how many are gone."""
    return sketches.vocabulary_overlap(words.words_of(subscribed(spark, tables, topics)))


# --- archive health ------------------------------------------------------------------------------

def archive_duplicate_report(spark: SparkSession, tables: str) -> DataFrame:
    """Records the at-least-once archiver landed more than once, with their landings."""
    return archive.duplicate_report(archive_records(spark, tables))


def topic_partition_summary(spark: SparkSession, tables: str) -> DataFrame:
    """Per topic partition: rows, records, offsets, tombstones, keyless and create-time records, time range."""
    return archive.partition_summary(archive_records(spark, tables))


def malformed_payload_report(spark: SparkSession, tables: str, quarantine: str | None = None) -> DataFrame:
    """Records whose payload cannot be counted as text (null, malformed, empty, only spaces), with the reason.

    The listed records are also set aside in full under ``quarantine`` (a new
    folder under the checkpoint folder by default), apart from the counted stream.
    """
    records = archive_records(spark, tables)
    report = archive.malformed_payloads(records)
    if spark.sparkContext.getCheckpointDir():  # computed once for the quarantine and the result
        report = report.checkpoint()
    archive.quarantine_payloads(records, quarantine or fresh_dir(spark, "payload-quarantine"), report)
    return report


def arrival_delay_profile(spark: SparkSession, tables: str) -> DataFrame:
    """Per topic: records by delay band between timestamp and landing, future-dated ones apart."""
    return archive.arrival_delay_profile(archive_records(spark, tables))


def record_archive_table(spark: SparkSession, tables: str) -> DataFrame:
    """Each log record once, as first landed, over all topics."""
    return first_landings(archive_records(spark, tables))


def missed_record_ranges(spark: SparkSession, tables: str) -> DataFrame:
    """Stretches of the log that the running consumer never received, with the records and words lost."""
    return delivery.missed_record_ranges(archive_records(spark, tables), table(spark, tables, "record_arrivals"))


def resent_files(spark: SparkSession, tables: str) -> DataFrame:
    """Producer files whose content was already sent under another id, and the words each repeat adds."""
    return delivery.resent_files(files.read_producer_files(spark, f"{tables.rstrip('/')}/producer_files.parquet"))


def trending_words(spark: SparkSession, tables: str, k: int = 20, topics=DEFAULT_TOPICS) -> DataFrame:
    """For each hour, the ``k`` words whose share of all words rose most over the hour before."""
    return delivery.trending_words(words.words_of(subscribed(spark, tables, topics)), k)


def reread_record_ranges(spark: SparkSession, tables: str) -> DataFrame:
    """Stretches of the log that a consumer group read again, and the words it counted too often."""
    return delivery.reread_record_ranges(archive_records(spark, tables), table(spark, tables, "committed_offsets"))


def producer_sessions(spark: SparkSession, tables: str, gap: dt.timedelta = dt.timedelta(minutes=5), topics=DEFAULT_TOPICS) -> DataFrame:
    """When each producer was active without a longer pause than ``gap``, and how much it sent."""
    return bursts.producer_sessions(delivery.first_copies(subscribed_copies(spark, tables, topics)), gap)


# --- vocabulary ----------------------------------------------------------------------------------

def spelling_variants(spark: SparkSession, tables: str, topics=DEFAULT_TOPICS) -> DataFrame:
    """Pairs of words that differ by one character, with their counts: typing errors, case, punctuation."""
    found = words.words_of(subscribed(spark, tables, topics), keep=())
    return vocabulary.spelling_variants(found.groupBy("word").agg(F.count(F.lit(1)).alias("occurrences")))


def word_collocations(spark: SparkSession, tables: str, min_occurrences: int = 5, min_score: float = 10.83, topics=DEFAULT_TOPICS) -> DataFrame:
    """Neighbouring words that occur together more often than chance explains: names and fixed expressions."""
    return vocabulary.word_collocations(words.split_messages(subscribed(spark, tables, topics)), min_occurrences, min_score)


def word_bursts(spark: SparkSession, tables: str, penalty: float = 5.0, topics=DEFAULT_TOPICS) -> DataFrame:
    """For each word, the stretches of minutes in which it was used far more often than usual."""
    return bursts.word_bursts(words.words_of(subscribed(spark, tables, topics)), penalty)


# --- consumer offsets ----------------------------------------------------------------------------

def latest_commits(spark: SparkSession, tables: str) -> DataFrame:
    """The commit in force per consumer group and partition, from the whole commit log."""
    return offsets.latest_commits(table(spark, tables, "committed_offsets"))


def latest_commits_table(spark: SparkSession, tables: str, table_dir: str | None = None) -> DataFrame:
    """The commit log merged into a commit table (new under the checkpoint folder by default)."""
    table_dir = table_dir or fresh_dir(spark, "commit-table")
    return offsets.upsert_commits(table(spark, tables, "committed_offsets"), table_dir)


def consumer_lag(spark: SparkSession, tables: str) -> DataFrame:
    """Per consumer group and partition of its topics: log end, commit in force, lag and records still to read."""
    return offsets.consumer_lag(
        archive_records(spark, tables).select("topic", "partition", "offset"),
        table(spark, tables, "committed_offsets"),
        table(spark, tables, "consumer_groups"),
    )


def resume_after_stop(spark: SparkSession, tables: str, group: str = offsets.DEFAULT_GROUP) -> DataFrame:
    """The records consumer ``group`` still has to read after a stop, from its commits in force."""
    return offsets.records_to_resume(
        archive_records(spark, tables),
        table(spark, tables, "committed_offsets"),
        table(spark, tables, "consumer_groups"),
        group,
    )


# --- the sink table ------------------------------------------------------------------------------

def sink_log_summary(spark: SparkSession, tables: str) -> DataFrame:
    """Per word of the sink table: emissions, largest and summed running counts, first and last insert."""
    return sinklog.sink_log_summary(table(spark, tables, "word_count_log"))


# --- the stream, replayed as a batch plan -----------------------------------------------------------

def watermark_words(spark: SparkSession, tables: str, delay_ms: int = replay.DEFAULT_DELAY_MS,
                    topics=DEFAULT_TOPICS) -> DataFrame:
    """Final count per (word, timestamp) of the words the stream keeps under the watermark."""
    return replay.watermarked_counts(subscribed_copies(spark, tables, topics), delay_ms)


def update_changelog(spark: SparkSession, tables: str, delay_ms: int = replay.DEFAULT_DELAY_MS,
                     topics=DEFAULT_TOPICS) -> DataFrame:
    """The stream's update-mode change log: per landing, every (word, timestamp) that changed and its new count."""
    return replay.changelog(subscribed_copies(spark, tables, topics), delay_ms)


def update_changelog_lagged_watermark(spark: SparkSession, tables: str,
                                      delay_ms: int = replay.DEFAULT_DELAY_MS,
                                      topics=DEFAULT_TOPICS) -> DataFrame:
    """The change log when batches run back to back, dropping by the watermark known a batch earlier."""
    return replay.changelog(subscribed_copies(spark, tables, topics), delay_ms, lag=2)


def live_state(spark: SparkSession, tables: str, delay_ms: int = replay.DEFAULT_DELAY_MS,
               topics=DEFAULT_TOPICS) -> DataFrame:
    """Counts the stream still holds in state after the last landing (keys after the final watermark)."""
    return replay.live_state(subscribed_copies(spark, tables, topics), delay_ms)


def late_word_audit(spark: SparkSession, tables: str, delay_ms: int = replay.DEFAULT_DELAY_MS,
                    topics=DEFAULT_TOPICS) -> DataFrame:
    """Records whose words the stream dropped as late, with the watermark that dropped them."""
    return replay.late_records(subscribed_copies(spark, tables, topics), delay_ms)


def batch_progress(spark: SparkSession, tables: str, delay_ms: int = replay.DEFAULT_DELAY_MS,
                   topics=DEFAULT_TOPICS) -> DataFrame:
    """Per landing: records, words, words dropped as late, watermark, latest word time and emissions."""
    return replay.batch_progress(subscribed_copies(spark, tables, topics), delay_ms)


def watermark_delay_sweep(spark: SparkSession, tables: str, delays_s=replay.DEFAULT_SWEEP_DELAYS_S,
                          topics=DEFAULT_TOPICS) -> DataFrame:
    """Words kept and dropped, keys kept and change-log rows for each candidate allowed lateness."""
    return replay.delay_sweep(subscribed_copies(spark, tables, topics), delays_s)


def state_size_forecast(spark: SparkSession, tables: str, delays_s=forecast.DEFAULT_DELAYS_S,
                        topics=DEFAULT_TOPICS) -> DataFrame:
    """Keys the stream's state would hold over time under each allowed lateness, to size it before raising the delay."""
    arrived = forecast.arrived_words(subscribed(spark, tables, topics), table(spark, tables, "record_arrivals"))
    return forecast.state_sizes(arrived, delays_s)


def event_time_records(spark: SparkSession, tables: str, delay_ms: int = replay.DEFAULT_DELAY_MS,
                       topics=DEFAULT_TOPICS) -> DataFrame:
    """The stream's accepted emissions as sink rows that keep event time (the true count is the largest)."""
    return replay.event_time_records(subscribed_copies(spark, tables, topics), delay_ms)


def rejected_emissions(spark: SparkSession, tables: str, delay_ms: int = replay.DEFAULT_DELAY_MS,
                       topics=DEFAULT_TOPICS) -> DataFrame:
    """The stream's emissions the sink table cannot hold, with the reason (its quarantine output)."""
    return replay.rejected_emissions(subscribed_copies(spark, tables, topics), delay_ms)


def sink_overcount_reconciliation(spark: SparkSession, tables: str, delay_ms: int = replay.DEFAULT_DELAY_MS,
                                  topics=DEFAULT_TOPICS) -> DataFrame:
    """Per storable word: true kept occurrences against the sum of its logged running counts."""
    return replay.overcount_reconciliation(subscribed_copies(spark, tables, topics), delay_ms)
