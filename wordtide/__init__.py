"""wordtide: word analytics over message logs, built on Spark DataFrames.

The library reads text messages from a partitioned log (Kafka, or an archive
of its records in Parquet), splits them into words, counts each word per exact
message timestamp under an event-time watermark, and appends every changed
count to a relational sink table, setting aside rows the table cannot hold.

Every transformation is a ``DataFrame -> DataFrame`` function built from
``pyspark.sql.functions`` so it runs unchanged on batch tables and on
Structured Streaming inputs, and stays inside whole-stage code generation.
"""

__all__ = ["schemas", "session"]
