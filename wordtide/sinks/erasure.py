"""Erasing producers from the record archive and from the counts made of it.

The archive table holds every landed copy as Parquet under ``topic=/landed_hour=/run=``.
As in the count table, a write never deletes: parts that held erased records are written
again without them as a new run, readers take the latest run of each part, and
the files of earlier runs (``superseded_parts``) are left to the owner of the table to delete.

Counts are corrected before the archive, which still tells what to erase if a run
is stopped between. Corrected counts are those of the records that stay, not
differences, so repeating a step changes nothing.
"""

from __future__ import annotations

import time
from collections.abc import Iterable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from wordtide.operators.words import count_words, words_of
from wordtide.schemas import ARCHIVED_RECORD, RECORD_KEY
from wordtide.session import fresh_dir
from wordtide.sinks.counts import hour_of, read_counts, write_counts
from wordtide.sizing import bounded_broadcast
from wordtide.sources.records import DEFAULT_TOPICS, first_landings, subscribe

COLUMNS = [f.name for f in ARCHIVED_RECORD]
PART = ["topic", "landed_hour"]
FILES_PER_TASK = 50
STORED = "topic string, partition int, offset long, key binary, value binary, timestamp timestamp, timestampType int, landed_at timestamp, landed_hour long, run long"


def write_archive(records: DataFrame, table_dir: str, parts: DataFrame | None = None) -> None:
    """Add ``records`` as a new run of the parts they belong to, and of ``parts`` even without records.

    Records that lie in order of landing, as archived, are written where they are;
    others are first brought together by part, or each task would leave many small files.
    """
    rows = records.select(*COLUMNS).withColumn("landed_hour", hour_of("landed_at"))
    spread = rows.groupBy(F.spark_partition_id().alias("task")).agg(F.count_distinct(*PART).alias("parts"))
    if (spread.agg(F.max("parts")).first()[0] or 0) > FILES_PER_TASK:
        rows = rows.repartitionByRange(*PART, "partition", "offset")
    if parts is not None:
        rows = rows.unionByName(parts.select(*PART), allowMissingColumns=True)
    (rows.withColumn("run", F.lit(time.time_ns() // 1000))
     .write.mode("append").option("compression", "zstd").partitionBy(*PART, "run").parquet(table_dir))


def _runs(spark: SparkSession, table_dir: str) -> DataFrame:
    return spark.read.schema(STORED).parquet(table_dir)


def read_archive_table(spark: SparkSession, table_dir: str) -> DataFrame:
    """All copies in the archive as it reads now, with their ``landed_hour``."""
    rows = _runs(spark, table_dir)
    latest = bounded_broadcast(rows.groupBy(*PART).agg(F.max("run").alias("run")))
    return rows.join(latest, [*PART, "run"]).where("offset IS NOT NULL").select(*COLUMNS, "landed_hour")


def superseded_parts(spark: SparkSession, table_dir: str) -> DataFrame:
    """Parts of earlier runs (``topic``, ``landed_hour``, ``run``) that no reader needs and that may hold erased records."""
    runs = _runs(spark, table_dir).select(*PART, "run").distinct()
    return runs.join(runs.groupBy(*PART).agg(F.max("run").alias("latest")), PART).where("run < latest").drop("latest")


def erase_producers(spark: SparkSession, keys: Iterable[bytes], archive_dir: str, count_dir: str, topics=DEFAULT_TOPICS) -> DataFrame:
    """Erase all records of which any copy has one of the producer ``keys``, and take their words out of the counts.

    The archive loses them in every topic. The count table holds ``topics``; only
    the hours with erased records are read and written. Returned: every (word,
    timestamp) whose count changed, with ``old_count`` and ``new_count`` (0: removed). A run that was
    stopped is completed by another, which reports what was left to change.
    """
    archive = read_archive_table(spark, archive_dir)
    named = F.coalesce(F.col("key").isin([bytearray(k) for k in keys]), F.lit(False))
    # Only copies without the key have to be looked up, and few of them belong to an erased record.
    ids = archive.where(named).select(*RECORD_KEY).distinct()
    others = bounded_broadcast(archive.where(~named).select(*RECORD_KEY).join(ids, RECORD_KEY, "left_semi").distinct())

    def erased(copies: DataFrame) -> DataFrame:
        return copies.where(named).unionByName(copies.where(~named).join(others, RECORD_KEY, "left_semi"))

    def kept(copies: DataFrame) -> DataFrame:
        return copies.where(~named).join(others, RECORD_KEY, "left_anti")

    counted = subscribe(archive, topics)
    words = fresh_dir(spark, "erased-words")
    words_of(first_landings(erased(counted))).distinct().write.parquet(words)
    gone = spark.read.parquet(words).where("timestamp IS NOT NULL")
    stay = kept(counted).join(gone.select("timestamp").distinct(), "timestamp", "left_semi")
    left = count_words(words_of(first_landings(stay)))
    recounted = gone.join(left, ["word", "timestamp"], "left").select("word", "timestamp", F.coalesce("word_count", F.lit(0)).alias("new_count"))
    hours = [r.hour for r in gone.select(hour_of("timestamp").alias("hour")).distinct().collect()]  # hours, not records

    # Stored counts and their corrections meet in order of time, as the table keeps them, so they move once.
    found = fresh_dir(spark, "corrected-counts")
    stored = read_counts(spark, count_dir, hours).withColumnRenamed("word_count", "old_count")
    (stored.unionByName(recounted, allowMissingColumns=True).repartitionByRange("timestamp", "word")
     .groupBy("word", "timestamp").agg(F.max("old_count").alias("old_count"), F.max("new_count").alias("new_count"))
     .where("old_count IS NOT NULL").write.option("compression", "zstd").parquet(found))
    corrected = spark.read.parquet(found)
    changes = corrected.where("old_count != new_count")

    if not changes.isEmpty():
        left_over = corrected.select("word", "timestamp", F.coalesce("new_count", "old_count").alias("word_count")).where("word_count > 0")
        write_counts(left_over, count_dir, hours=hours, in_order=True)
    touched = bounded_broadcast(erased(archive).select(*PART).distinct())
    if not touched.isEmpty():
        write_archive(kept(archive.join(touched, PART, "left_semi")), archive_dir, touched)
    return changes
