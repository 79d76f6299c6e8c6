"""Health reports over the archived log: copies, per-partition volume, bad payloads.

These read all topics. Each groups by record identity first, a shuffle spread
evenly over offsets, so the hot partition of the busiest topic never lands in
one task; the per-partition roll-up after it is pre-combined on the map side.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from wordtide.schemas import RECORD_KEY

NULL_PAYLOAD = "null_payload"
INVALID_UTF8 = "invalid_utf8"
EMPTY = "empty"
ONLY_SPACES = "only_spaces"


def duplicate_report(records: DataFrame) -> DataFrame:
    """Records landed more than once: copies, first/last landing, copies within one file.

    Copies are counted per (record, landing) with map-side combining, so a
    record copied very many times still reaches the reducers as few rows.
    """
    per_landing = records.groupBy(*RECORD_KEY, "landed_at").agg(F.count(F.lit(1)).alias("n"))
    return (
        per_landing.groupBy(*RECORD_KEY)
        .agg(
            F.sum("n").alias("copies"),
            F.min("landed_at").alias("first_landed_at"),
            F.max("landed_at").alias("last_landed_at"),
            F.count(F.lit(1)).alias("landings"),
        )
        .where(F.col("copies") > 1)
        .select(*RECORD_KEY, "copies", "first_landed_at", "last_landed_at",
                (F.col("copies") - F.col("landings")).alias("same_file_copies"))
    )


def partition_summary(records: DataFrame) -> DataFrame:
    """Per (topic, partition): rows, distinct records, offsets, tombstones, keyless, times."""
    per_record = records.groupBy(*RECORD_KEY).agg(
        F.count(F.lit(1)).alias("rows"),
        F.max(F.col("value").isNull().cast("int")).alias("tomb"),
        F.max(F.col("key").isNull().cast("int")).alias("keyless"),
        F.max((F.col("timestampType") == 0).cast("int")).alias("create_time"),
        F.min("timestamp").alias("min_ts"),
        F.max("timestamp").alias("max_ts"),
    )
    return per_record.groupBy("topic", "partition").agg(
        F.sum("rows").alias("rows"),
        F.count(F.lit(1)).alias("records"),
        F.min("offset").alias("min_offset"),
        F.max("offset").alias("max_offset"),
        F.sum("tomb").cast("long").alias("tombstones"),
        F.sum("keyless").cast("long").alias("keyless"),
        F.min("min_ts").alias("min_timestamp"),
        F.max("max_ts").alias("max_timestamp"),
        F.sum("create_time").cast("long").alias("create_time_records"),
    )


def payload_reason(value: str = "value"):
    """Why a payload cannot be counted as text: null, malformed UTF-8, empty, only spaces."""
    v = F.col(value)
    text = v.cast("string")
    return (
        F.when(v.isNull(), F.lit(NULL_PAYLOAD))
        .when(~F.is_valid_utf8(text), F.lit(INVALID_UTF8))
        .when(F.octet_length(v) == 0, F.lit(EMPTY))
        .when(F.rtrim(text) == F.lit(""), F.lit(ONLY_SPACES))
    )


def malformed_payloads(records: DataFrame) -> DataFrame:
    """Records (earliest copy) whose payload is null, malformed, empty or only spaces.

    The reason is computed before the shuffle, so only identity, landing time,
    reason and size cross the network, never the payload.
    """
    narrow = records.select(
        *RECORD_KEY, "landed_at", payload_reason().alias("reason"),
        F.octet_length("value").cast("int").alias("bytes"),
    )
    w = Window.partitionBy(*RECORD_KEY).orderBy("landed_at")
    first = narrow.withColumn("_copy", F.row_number().over(w)).where(F.col("_copy") == 1)
    return first.where(F.col("reason").isNotNull()).select(*RECORD_KEY, "reason", "bytes")


# Upper bounds of the delay bands, in milliseconds: 2 s (the default lateness),
# 1 minute, 1 hour, 1 day.
DELAY_BANDS_MS = (2_000, 60_000, 3_600_000, 86_400_000)


def arrival_delay_profile(records: DataFrame) -> DataFrame:
    """Per topic: records by delay between their timestamp and their first landing.

    ``future`` counts records timed after they landed (a clock running ahead,
    which raises the watermark and makes on-time traffic late); the bands then
    count delays up to 2 s, 1 minute, 1 hour and 1 day, and ``older`` the rest,
    where reset clocks show up. Records are taken once, in their first landing.
    """
    first = records.groupBy(*RECORD_KEY).agg(
        F.min("landed_at").alias("landed_at"),
        F.min_by("timestamp", "landed_at").alias("timestamp"),
    )
    delay = (F.unix_micros("landed_at") - F.unix_micros("timestamp")) / 1000
    bands = [F.sum(F.when(delay < 0, 1).otherwise(0)).cast("long").alias("future")]
    lower = 0
    for name, upper in zip(("within_2s", "within_1min", "within_1h", "within_1d"), DELAY_BANDS_MS):
        in_band = (delay >= 0) & (delay <= upper) if lower == 0 else (delay > lower) & (delay <= upper)
        bands.append(F.sum(F.when(in_band, 1).otherwise(0)).cast("long").alias(name))
        lower = upper
    bands.append(F.sum(F.when(delay > lower, 1).otherwise(0)).cast("long").alias("older"))
    return first.groupBy("topic").agg(
        F.count(F.lit(1)).alias("records"), *bands,
        F.max(F.when(delay < 0, -delay)).cast("long").alias("max_future_ms"),
    )


def quarantine_payloads(records: DataFrame, folder: str, report: DataFrame | None = None) -> None:
    """Append the records of ``malformed_payloads`` in full, with their reason, to ``folder``.

    Written by reason, apart from anything counted. Only rows that carry a
    reason are joined to the report's identities (the first copy of a flagged
    record is itself flagged), so clean payloads never cross the network.
    ``report`` is ``malformed_payloads(records)`` when already computed.
    """
    flagged = (report if report is not None else malformed_payloads(records)).select(*RECORD_KEY)
    candidates = records.withColumn("reason", payload_reason()).where(F.col("reason").isNotNull())
    w = Window.partitionBy(*RECORD_KEY).orderBy("landed_at")
    firsts = candidates.join(flagged, RECORD_KEY, "left_semi") \
        .withColumn("_copy", F.row_number().over(w)).where(F.col("_copy") == 1).drop("_copy")
    firsts.write.mode("append").partitionBy("reason").parquet(folder)
