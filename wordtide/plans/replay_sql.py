"""DuckDB statements that state what the replayed stream emits, for tests.

Batches are landings in ascending order; batch b drops words timed at or before
the latest word time of batches before b, minus 2 seconds.
"""

from wordtide.operators.words_sql import SUBSCRIBED_WORDS

MARKED_WORDS = SUBSCRIBED_WORDS + """
, batches AS (
  SELECT landed_at, count(*) AS records FROM recs GROUP BY landed_at
), batch_max AS (
  SELECT b.landed_at, b.records, max(w."timestamp") AS max_word_time
  FROM batches b LEFT JOIN words w USING (landed_at) GROUP BY b.landed_at, b.records
), marks AS (
  SELECT landed_at, records, max_word_time,
         max(max_word_time) OVER (ORDER BY landed_at ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING)
           - INTERVAL 2 SECOND AS wm,
         max(max_word_time) OVER (ORDER BY landed_at ROWS BETWEEN UNBOUNDED PRECEDING AND 2 PRECEDING)
           - INTERVAL 2 SECOND AS lagged_wm,
         max(max_word_time) OVER () - INTERVAL 2 SECOND AS final_wm
  FROM batch_max
), kept AS (
  SELECT w.* FROM words w JOIN marks m USING (landed_at) WHERE m.wm IS NULL OR w."timestamp" > m.wm
), changelog AS (
  SELECT landed_at, word, "timestamp", count(*) AS gained,
         CAST(sum(count(*)) OVER (PARTITION BY word, "timestamp" ORDER BY landed_at) AS BIGINT) AS word_count
  FROM kept GROUP BY landed_at, word, "timestamp"
)
"""

WATERMARK_WORDS = MARKED_WORDS + """
SELECT word, "timestamp", count(*) AS word_count FROM kept GROUP BY word, "timestamp"
"""

UPDATE_CHANGELOG = MARKED_WORDS + """
SELECT landed_at, word, "timestamp", word_count FROM changelog
"""

UPDATE_CHANGELOG_LAGGED_WATERMARK = MARKED_WORDS + """
, lagged_kept AS (
  SELECT w.* FROM words w JOIN marks m USING (landed_at) WHERE m.lagged_wm IS NULL OR w."timestamp" > m.lagged_wm
)
SELECT landed_at, word, "timestamp",
       CAST(sum(count(*)) OVER (PARTITION BY word, "timestamp" ORDER BY landed_at) AS BIGINT) AS word_count
FROM lagged_kept GROUP BY landed_at, word, "timestamp"
"""

LIVE_STATE = MARKED_WORDS + """
SELECT k.word, k."timestamp", count(*) AS word_count FROM kept k
WHERE k."timestamp" > (SELECT max(final_wm) FROM marks) GROUP BY k.word, k."timestamp"
"""

LATE_WORD_AUDIT = MARKED_WORDS + """
SELECT w.topic, w."partition", w."offset", w."timestamp", w.landed_at, m.wm AS watermark,
       count(*) AS words_dropped,
       CAST((epoch_us(m.wm) - epoch_us(w."timestamp")) / 1000 AS BIGINT) AS lateness_ms
FROM words w JOIN marks m USING (landed_at)
WHERE w."timestamp" <= m.wm
GROUP BY w.topic, w."partition", w."offset", w."timestamp", w.landed_at, m.wm
"""

BATCH_PROGRESS = MARKED_WORDS + """
, wstats AS (
  SELECT w.landed_at, count(*) AS words,
         count(*) FILTER (WHERE m.wm IS NOT NULL AND w."timestamp" <= m.wm) AS dropped
  FROM words w JOIN marks m USING (landed_at) GROUP BY w.landed_at
), em AS (SELECT landed_at, count(*) AS emissions FROM changelog GROUP BY landed_at)
SELECT m.landed_at, CAST(m.records AS BIGINT) AS records, CAST(coalesce(s.words, 0) AS BIGINT) AS words,
       CAST(coalesce(s.dropped, 0) AS BIGINT) AS dropped, m.wm AS watermark, m.max_word_time,
       CAST(coalesce(e.emissions, 0) AS BIGINT) AS emissions
FROM marks m LEFT JOIN wstats s USING (landed_at) LEFT JOIN em e USING (landed_at)
"""

WATERMARK_DELAY_SWEEP = MARKED_WORDS + """
, prior AS (
  SELECT landed_at, max(max_word_time) OVER (ORDER BY landed_at ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) AS pm
  FROM marks
), delays AS (SELECT unnest([0, 2, 10, 60, 600, 3600]) AS delay_s),
dw AS (
  SELECT d.delay_s, w.landed_at, w.word, w."timestamp",
         (p.pm IS NULL OR w."timestamp" > p.pm - to_seconds(d.delay_s)) AS kept
  FROM words w JOIN prior p USING (landed_at), delays d
)
SELECT CAST(delay_s AS BIGINT) AS delay_s,
       CAST(count(*) FILTER (WHERE kept) AS BIGINT) AS kept_words,
       CAST(count(*) FILTER (WHERE NOT kept) AS BIGINT) AS dropped_words,
       CAST(count(DISTINCT (word, "timestamp")) FILTER (WHERE kept) AS BIGINT) AS kept_keys,
       CAST(count(DISTINCT (landed_at, word, "timestamp")) FILTER (WHERE kept) AS BIGINT) AS emissions
FROM dw GROUP BY delay_s
"""

REJECTED_EMISSIONS = MARKED_WORDS + """
SELECT word, word_count,
       CASE WHEN word IS NULL OR word_count > 2147483647 THEN 'null_field'
            WHEN length(word) > 45 THEN 'word_too_long'
            WHEN contains(word, chr(0)) THEN 'nul_character' END AS reason
FROM changelog
WHERE word IS NULL OR word_count > 2147483647 OR length(word) > 45 OR contains(word, chr(0))
"""

SINK_OVERCOUNT_RECONCILIATION = MARKED_WORDS + """
SELECT word, CAST(sum(gained) AS BIGINT) AS true_count, CAST(sum(word_count) AS BIGINT) AS logged_sum,
       count(*) AS emissions, CAST(sum(word_count) - sum(gained) AS BIGINT) AS overcount
FROM changelog WHERE length(word) <= 45 AND NOT contains(word, chr(0))
GROUP BY word
"""

STATE_SIZE_FORECAST = SUBSCRIBED_WORDS + """
, arrived AS (
  SELECT topic, "partition", "offset", epoch_us(min(received_at)) // 10000000 * 10 AS batch FROM record_arrivals GROUP BY ALL
), arrived_words AS (
  SELECT batch, word, epoch_us("timestamp") AS ts FROM words JOIN arrived USING (topic, "partition", "offset")
), marks AS (
  SELECT batch, max(latest) OVER (ORDER BY batch) AS latest,
         max(latest) OVER (ORDER BY batch ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) AS before
  FROM (SELECT batch, max(ts) AS latest FROM arrived_words GROUP BY batch)
), keys AS (
  SELECT first, ts, count(*) AS n FROM (SELECT word, ts, min(batch) AS first FROM arrived_words GROUP BY ALL) GROUP BY first, ts
), delays AS (SELECT unnest([2, 60, 600])::BIGINT AS delay_s)
SELECT delay_s, to_timestamp(batch) AS batch_start,
       CAST(coalesce(sum(n) FILTER (WHERE before IS NULL OR ts > before - delay_s * 1000000), 0) AS BIGINT) AS peak_keys,
       CAST(coalesce(sum(n) FILTER (WHERE ts > latest - delay_s * 1000000), 0) AS BIGINT) AS live_keys
FROM marks JOIN keys ON first <= batch, delays GROUP BY delay_s, batch
"""
