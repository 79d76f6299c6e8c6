"""DuckDB statements stating what the archive, offset, file and sink-log jobs return (for tests)."""

from wordtide.operators.words_sql import DECODED_VALUE

ARCHIVE_DUPLICATE_REPORT = """
SELECT topic, "partition", "offset", count(*) AS copies, min(landed_at) AS first_landed_at,
       max(landed_at) AS last_landed_at, count(*) - count(DISTINCT landed_at) AS same_file_copies
FROM topic_records GROUP BY topic, "partition", "offset" HAVING count(*) > 1
"""

TOPIC_PARTITION_SUMMARY = """
WITH per AS (
  SELECT topic, "partition", "offset", count(*) AS n, bool_or(value IS NULL) AS tomb,
         bool_or("key" IS NULL) AS keyless, bool_or("timestampType" = 0) AS ct,
         min("timestamp") AS mn, max("timestamp") AS mx
  FROM topic_records GROUP BY ALL
)
SELECT topic, "partition", CAST(sum(n) AS BIGINT) AS rows, count(*) AS records, min("offset") AS min_offset,
       max("offset") AS max_offset, count(*) FILTER (WHERE tomb) AS tombstones,
       count(*) FILTER (WHERE keyless) AS keyless, min(mn) AS min_timestamp, max(mx) AS max_timestamp,
       count(*) FILTER (WHERE ct) AS create_time_records
FROM per GROUP BY topic, "partition"
"""

MALFORMED_PAYLOAD_REPORT = f"""
WITH recs AS (
  SELECT * FROM (
    SELECT *, row_number() OVER (PARTITION BY topic, "partition", "offset" ORDER BY landed_at) AS copy_no
    FROM topic_records) WHERE copy_no = 1
), tagged AS (
  SELECT topic, "partition", "offset", value,
         CASE WHEN value IS NULL THEN 'null_payload'
              WHEN encode({DECODED_VALUE}) <> value THEN 'invalid_utf8'
              WHEN octet_length(value) = 0 THEN 'empty'
              WHEN regexp_full_match(hex(value), '(20)+') THEN 'only_spaces' END AS reason
  FROM recs
)
SELECT topic, "partition", "offset", reason, CAST(octet_length(value) AS INTEGER) AS bytes
FROM tagged WHERE reason IS NOT NULL
"""

LATEST_COMMITS = """
WITH d AS (SELECT DISTINCT group_id, topic, "partition", next_offset, committed_at, metadata FROM committed_offsets),
r AS (
  SELECT *, row_number() OVER (PARTITION BY group_id, topic, "partition"
                               ORDER BY committed_at DESC, next_offset DESC, metadata ASC NULLS FIRST) AS rk,
         count(*) OVER (PARTITION BY group_id, topic, "partition") AS commits
  FROM d
)
SELECT group_id, topic, "partition", next_offset, committed_at, metadata, commits FROM r WHERE rk = 1
"""

_GROUP_TOPICS = """
gt AS (
  SELECT DISTINCT group_id, trim(t, ' ') AS topic
  FROM (SELECT group_id, unnest(string_split(topics, ',')) AS t FROM consumer_groups)
  WHERE trim(t, ' ') <> ''
), inforce AS (
  SELECT group_id, topic, "partition", next_offset FROM (
    SELECT *, row_number() OVER (PARTITION BY group_id, topic, "partition"
                                 ORDER BY committed_at DESC, next_offset DESC) AS rk
    FROM (SELECT DISTINCT * FROM committed_offsets)) WHERE rk = 1
)
"""

CONSUMER_LAG = "WITH " + _GROUP_TOPICS + """
, ends AS (SELECT topic, "partition", max("offset") + 1 AS end_offset FROM topic_records GROUP BY ALL),
offs AS (SELECT DISTINCT topic, "partition", "offset" FROM topic_records)
SELECT gt.group_id, e.topic, e."partition", e.end_offset, c.next_offset AS committed,
       CASE WHEN c.next_offset IS NOT NULL THEN greatest(e.end_offset - c.next_offset, 0) END AS offset_lag,
       (SELECT count(*) FROM offs o WHERE o.topic = e.topic AND o."partition" = e."partition"
          AND (c.next_offset IS NULL OR o."offset" >= c.next_offset)) AS pending
FROM gt JOIN ends e USING (topic)
LEFT JOIN inforce c ON c.group_id = gt.group_id AND c.topic = e.topic AND c."partition" = e."partition"
"""

RESUME_AFTER_STOP = "WITH " + _GROUP_TOPICS + """
, recs AS (
  SELECT * FROM (
    SELECT *, row_number() OVER (PARTITION BY topic, "partition", "offset" ORDER BY landed_at) AS copy_no
    FROM topic_records) WHERE copy_no = 1
)
SELECT r.topic, r."partition", r."offset", r."timestamp", r.value
FROM recs r JOIN gt ON gt.topic = r.topic AND gt.group_id = 'wc-main'
JOIN consumer_groups g ON g.group_id = gt.group_id
LEFT JOIN inforce c ON c.group_id = gt.group_id AND c.topic = r.topic AND c."partition" = r."partition"
WHERE (c.next_offset IS NOT NULL AND r."offset" >= c.next_offset)
   OR (c.next_offset IS NULL AND g.starting_offsets = 'earliest')
"""

SINK_LOG_SUMMARY = """
SELECT word, count(*) AS emissions, max(word_count) AS max_count, CAST(sum(word_count) AS BIGINT) AS sum_count,
       min(created_at) AS first_created_at, max(created_at) AS last_created_at
FROM word_count_log GROUP BY word
"""

_FILE_LINES = r"""
WITH f AS (
  SELECT file_id, topic, uploaded_at,
         regexp_replace(body, '\r?\n\z', '') AS cut
  FROM producer_files WHERE body IS NOT NULL AND body <> ''
), l AS (
  SELECT file_id, topic, uploaded_at, unnest(string_split_regex(cut, '\r?\n')) AS line,
         generate_subscripts(string_split_regex(cut, '\r?\n'), 1) AS line_no
  FROM f
), lines AS (
  SELECT file_id, CAST(line_no AS INTEGER) AS line_no, topic,
         line AS value,
         uploaded_at AS "timestamp"
  FROM l
)
"""

SOURCE_TEXT_LINES = _FILE_LINES + "SELECT * FROM lines"

TEXT_FILE_TO_TOPIC = _FILE_LINES + """
SELECT file_id, line_no, topic, encode(value) AS value, "timestamp" FROM lines
"""

FILE_MESSAGES_WORD_COUNTS = _FILE_LINES + """
, toks AS (
  SELECT "timestamp", CASE WHEN value = '' THEN ['']
                           WHEN rtrim(value, ' ') = '' THEN []::VARCHAR[]
                           ELSE string_split(rtrim(value, ' '), ' ') END AS parts
  FROM lines WHERE topic IN ('chat-in-0', 'chat-in-1')
), words AS (SELECT "timestamp", unnest(parts) AS word FROM toks)
SELECT word, "timestamp", count(*) AS word_count FROM words GROUP BY word, "timestamp"
"""

RECORD_ARCHIVE_UPSERT = """
SELECT topic, "partition", "offset", "key", value, "timestamp", "timestampType", landed_at FROM (
  SELECT *, row_number() OVER (PARTITION BY topic, "partition", "offset" ORDER BY landed_at) AS copy_no
  FROM topic_records) WHERE copy_no = 1
"""

ARRIVAL_DELAY_PROFILE = """
WITH first AS (
  SELECT topic, "partition", "offset", min(landed_at) AS landed_at, arg_min("timestamp", landed_at) AS ts
  FROM topic_records GROUP BY ALL
), d AS (SELECT topic, (epoch_us(landed_at) - epoch_us(ts)) / 1000 AS delay FROM first)
SELECT topic, count(*) AS records,
       count(*) FILTER (WHERE delay < 0) AS future,
       count(*) FILTER (WHERE delay >= 0 AND delay <= 2000) AS within_2s,
       count(*) FILTER (WHERE delay > 2000 AND delay <= 60000) AS within_1min,
       count(*) FILTER (WHERE delay > 60000 AND delay <= 3600000) AS within_1h,
       count(*) FILTER (WHERE delay > 3600000 AND delay <= 86400000) AS within_1d,
       count(*) FILTER (WHERE delay > 86400000) AS older,
       CAST(max(-delay) FILTER (WHERE delay < 0) AS BIGINT) AS max_future_ms
FROM d GROUP BY topic
"""
