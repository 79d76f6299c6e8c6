"""The producer outbox as a stream: every new file's lines sent as messages, once.

Files arrive as rows of (file_id, path, topic, body, uploaded_at) in an outbox
folder. Each micro-batch splits the new files into lines and appends them to
a record folder partitioned by topic through Spark's file sink, whose commit
log makes the output exactly-once across restarts of the same checkpoint.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery

from wordtide.schemas import PRODUCER_FILE
from wordtide.sources.files import file_messages


def start_outbox(spark: SparkSession, outbox: str, messages: str, checkpoint: str,
                 trigger: dict | None = None, **source_options: str) -> StreamingQuery:
    reader = spark.readStream.schema(PRODUCER_FILE)
    for k, v in source_options.items():
        reader = reader.option(k, v)
    lines = file_messages(reader.parquet(outbox))
    w = (lines.writeStream.format("parquet").option("checkpointLocation", checkpoint)
         .partitionBy("topic").outputMode("append"))
    if trigger:
        w = w.trigger(**trigger)
    return w.start(messages)


def read_messages(spark: SparkSession, messages: str) -> DataFrame:
    """The sent messages; the schema is given, as topic folders named like numbers would be read as numbers."""
    return spark.read.schema("file_id long, line_no int, topic string, value binary, timestamp timestamp").parquet(messages)
