"""Producer files: text files whose lines are sent to a topic, one message per line.

A line ends at a line feed; a carriage return just before it is removed; a final
line feed starts no extra line; an empty or null body has no lines. Blank lines
and lines of spaces are messages; nothing is trimmed, and a leading byte-order
mark stays in the first line.
"""

from __future__ import annotations

from collections.abc import Iterable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from wordtide.schemas import PRODUCER_FILE
from wordtide.sources.records import parse_topics


def read_producer_files(spark: SparkSession, path: str) -> DataFrame:
    return spark.read.parquet(path).select(*[F.col(f.name).cast(f.dataType) for f in PRODUCER_FILE])


def file_lines(files: DataFrame) -> DataFrame:
    """One row per line: file_id, line_no (1-based), topic, value (text), timestamp.

    Runs on batch and streaming inputs alike; each file is split in its own
    task, so a file's size bounds the work of one row, not of one partition.
    """
    body = F.col("body")
    # Drop the single final line end (it ends the last line), then split.
    lines = F.split(F.regexp_replace(body, "\r?\n\\z", ""), "\r?\n")
    return (
        files.where(body.isNotNull() & (body != ""))
        .select("file_id", "topic", F.col("uploaded_at").alias("timestamp"),
                F.posexplode(lines).alias("pos", "value"))
        .select(
            "file_id",
            (F.col("pos") + 1).cast("int").alias("line_no"),
            "topic",
            "value",
            "timestamp",
        )
    )


def file_messages(files: DataFrame) -> DataFrame:
    """Lines as log messages: value as UTF-8 bytes, ready to send to their topic."""
    return file_lines(files).select(
        "file_id", "line_no", "topic", F.encode("value", "UTF-8").alias("value"), "timestamp"
    )


def topic_files(files: DataFrame, topics: str | Iterable[str]) -> DataFrame:
    return files.where(F.col("topic").isin(parse_topics(topics)))


def write_topic_folder(messages: DataFrame, folder: str) -> None:
    """Append messages to a record folder partitioned by topic, one subfolder per topic."""
    messages.write.mode("append").partitionBy("topic").parquet(folder)


def text_file_messages(spark: SparkSession, paths: str | list[str], topic: str, timestamp) -> DataFrame:
    """Lines of plain text files as messages on ``topic`` at ``timestamp``.

    Read with Spark's text source split at line feeds only, so blank lines and
    lines of spaces stay messages and a lone carriage return stays in its
    line; a carriage return before the line feed is removed, as for producer
    files. Large files are split across tasks by the text source.
    """
    lines = spark.read.option("lineSep", "\n").text(paths)
    return lines.select(
        F.lit(topic).alias("topic"),
        F.regexp_replace("value", "\r\\z", "").alias("value"),
        F.lit(timestamp).cast("timestamp").alias("timestamp"),
    )
