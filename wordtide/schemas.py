"""Row shapes that flow through the word-count job.

The log record schema is the one Spark's Kafka source produces, plus the
archive's landing time; every later shape is a narrowing of it.
"""

from pyspark.sql import types as T

# A record as the log delivers it (Spark's Kafka source schema).
LOG_RECORD = T.StructType(
    [
        T.StructField("key", T.BinaryType()),
        T.StructField("value", T.BinaryType()),
        T.StructField("topic", T.StringType()),
        T.StructField("partition", T.IntegerType()),
        T.StructField("offset", T.LongType()),
        T.StructField("timestamp", T.TimestampType()),
        T.StructField("timestampType", T.IntegerType()),
    ]
)

# A record as the archiver stores it: the log record plus when its file landed.
ARCHIVED_RECORD = T.StructType(
    [
        T.StructField("topic", T.StringType()),
        T.StructField("partition", T.IntegerType()),
        T.StructField("offset", T.LongType()),
        T.StructField("key", T.BinaryType()),
        T.StructField("value", T.BinaryType()),
        T.StructField("timestamp", T.TimestampType()),
        T.StructField("timestampType", T.IntegerType()),
        T.StructField("landed_at", T.TimestampType()),
    ]
)

# A producer file handed to the console producer.
PRODUCER_FILE = T.StructType(
    [
        T.StructField("file_id", T.LongType()),
        T.StructField("path", T.StringType()),
        T.StructField("topic", T.StringType()),
        T.StructField("body", T.StringType()),
        T.StructField("uploaded_at", T.TimestampType()),
    ]
)

# One consumer-group offset commit.
COMMIT = T.StructType(
    [
        T.StructField("group_id", T.StringType()),
        T.StructField("topic", T.StringType()),
        T.StructField("partition", T.IntegerType()),
        T.StructField("next_offset", T.LongType()),
        T.StructField("committed_at", T.TimestampType()),
        T.StructField("metadata", T.StringType()),
    ]
)

# Identity of a log record.
RECORD_KEY = ["topic", "partition", "offset"]
