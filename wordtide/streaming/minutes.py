"""Words per minute as a stream that stores each minute once, when it can no longer change.

Running counts can't be summed, as each of them repeats the ones before it. Here
a minute is held in state until the watermark passes its end and is then appended
to the table, so stored counts add up. Words that come for a stored minute are
dropped. The table's log of complete batches and the checkpoint let a restarted
stream go on without losing or repeating a minute.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from wordtide.functions.text import decode_text, word_rows
from wordtide.plans.replay import DEFAULT_DELAY_MS

MINUTE_COUNT = "minute timestamp, word string, word_count long"


def closed_minutes(records: DataFrame, delay_ms: int = DEFAULT_DELAY_MS) -> DataFrame:
    """``minute``, ``word``, ``word_count`` of a stream of log records, for append mode."""
    words = word_rows(records.select("timestamp", decode_text("value").alias("value")))
    return (
        words.withWatermark("timestamp", f"{int(delay_ms)} milliseconds")
        .groupBy(F.window("timestamp", "1 minute").alias("w"), "word")
        .agg(F.count(F.lit(1)).alias("word_count"))
        .select(F.col("w.start").alias("minute"), "word", "word_count")
    )


def start_minute_counts(records: DataFrame, table_dir: str, checkpoint: str, delay_ms: int = DEFAULT_DELAY_MS,
                        trigger: dict | None = None) -> StreamingQuery:
    """Start storing the closed minutes of ``records`` in the Parquet table at ``table_dir``."""
    writer = (closed_minutes(records, delay_ms).writeStream.outputMode("append").format("parquet")
              .option("path", table_dir).option("checkpointLocation", checkpoint))
    return (writer.trigger(**trigger) if trigger else writer).start()


def read_minute_counts(spark: SparkSession, table_dir: str) -> DataFrame:
    """The stored minutes; only complete batches are read."""
    return spark.read.schema(MINUTE_COUNT).parquet(table_dir)
