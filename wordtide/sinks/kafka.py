"""Sending messages to Kafka topics through Spark's Kafka sink.

Needs the Kafka connector on the classpath. Rows carry their own ``topic``,
so one write fans out to every topic; extra options (security, acks, batching)
pass straight through.
"""

from __future__ import annotations

from pyspark.sql import DataFrame


def send(messages: DataFrame, brokers: str, **options: str) -> None:
    """Write rows (topic, value[, key]) as records of their topics."""
    cols = ["topic", "value"] + (["key"] if "key" in messages.columns else [])
    writer = messages.select(*cols).write.format("kafka").option("kafka.bootstrap.servers", brokers)
    for k, v in options.items():
        writer = writer.option(k, v)
    writer.save()
