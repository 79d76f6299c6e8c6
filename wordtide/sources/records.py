"""Log records: the live Kafka topics and the archive of their records.

The archive holds every record the archiver landed, at least once: a record
(topic, partition, offset) may appear again in a later landing, or twice in one
landing as identical rows. ``first_landings`` keeps each record once, in the
copy that landed first, which is what a consumer of the live log would have
read.
"""

from __future__ import annotations

from collections.abc import Iterable

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from wordtide.schemas import ARCHIVED_RECORD, LOG_RECORD, RECORD_KEY

# Topics the main word-count group subscribes to.
DEFAULT_TOPICS = ("chat-in-0", "chat-in-1")


def parse_topics(topics: str | Iterable[str] | None) -> list[str]:
    """Topic names from a comma-separated setting, as typed by an operator.

    Items are trimmed of surrounding spaces and empty items dropped; names are
    matched exactly and case-sensitively afterwards.
    """
    if topics is None:
        return []
    items = topics.split(",") if isinstance(topics, str) else list(topics)
    return [t.strip(" ") for t in items if t.strip(" ")]


def read_archive(spark: SparkSession, path: str, **options: str) -> DataFrame:
    """The archived records at ``path`` (Parquet), in the archive schema; ``options`` go to the reader."""
    return spark.read.options(**options).parquet(path).select(
        *[F.col(f.name).cast(f.dataType) for f in ARCHIVED_RECORD])


def subscribe(records: DataFrame, topics: str | Iterable[str] = DEFAULT_TOPICS) -> DataFrame:
    """Records of the given topics only; a filter Spark pushes into the scan."""
    names = parse_topics(topics)
    return records.where(F.col("topic").isin(names))


def first_landings(records: DataFrame) -> DataFrame:
    """Each (topic, partition, offset) once, in its earliest-landed copy.

    One shuffle on the record identity. Identities are spread evenly whatever
    the producer key, so a hot key does not make a hot task; Spark applies the
    rank limit on the map side before the shuffle as well.
    """
    w = Window.partitionBy(*RECORD_KEY).orderBy(F.col("landed_at").asc())
    return records.withColumn("_copy", F.row_number().over(w)).where(F.col("_copy") == 1).drop("_copy")


def kafka_options(brokers: str, topics: str | Iterable[str], starting_offsets: str | None = None,
                  **options: str) -> dict[str, str]:
    """Options of Spark's Kafka source for a subscription to ``topics``.

    Topics are trimmed and empty items dropped. Without ``starting_offsets`` the
    source starts at the latest offsets, like the original job; extra
    ``options`` (rate limits, security, ``failOnDataLoss``...) pass straight through.
    """
    opts = {"kafka.bootstrap.servers": brokers, "subscribe": ",".join(parse_topics(topics))}
    if starting_offsets:
        opts["startingOffsets"] = starting_offsets
    opts.update(options)
    return opts


def kafka_records(spark: SparkSession, brokers: str, topics: str | Iterable[str],
                  starting_offsets: str | None = None, **options: str) -> DataFrame:
    """The live topics as a stream of log records (Spark's Kafka source, connector jar required)."""
    reader = spark.readStream.format("kafka").options(**kafka_options(brokers, topics, starting_offsets, **options))
    return reader.load().select(*[F.col(f.name) for f in LOG_RECORD])


def archive_stream(spark: SparkSession, folder: str, topics: str | Iterable[str] = DEFAULT_TOPICS,
                   **options: str) -> DataFrame:
    """Archived records landing in ``folder`` as a stream, restricted to ``topics``.

    Read with the fixed archive schema (no inference); extra ``options`` go to
    the file source, e.g. ``maxFilesPerTrigger`` to take one landing per batch.
    """
    reader = spark.readStream.schema(ARCHIVED_RECORD)
    for k, v in options.items():
        reader = reader.option(k, v)
    return subscribe(reader.parquet(folder), topics)
