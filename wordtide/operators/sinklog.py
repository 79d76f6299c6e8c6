"""Reading the append-only sink table back."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def sink_log_summary(log: DataFrame) -> DataFrame:
    """Per word: emissions, largest and summed running counts, first and last insert time.

    The sum over-counts true occurrences, since every emission is a running
    total; the largest count per (word, event time) is the true one.
    """
    return log.groupBy("word").agg(
        F.count(F.lit(1)).alias("emissions"),
        F.max("word_count").alias("max_count"),
        F.sum("word_count").cast("long").alias("sum_count"),
        F.min("created_at").alias("first_created_at"),
        F.max("created_at").alias("last_created_at"),
    )
