"""DuckDB statements that state what the word jobs return, over the same tables.

They serve as independent checks of the Spark jobs: tests run both and compare.
Tables are registered as views under their names (``topic_records``...).
"""

# UTF-8 decoding with each maximal malformed subpart replaced by U+FFFD, done on
# the hex form of the payload. Each unit is either a well-formed sequence (kept),
# the longest well-formed prefix of one, or any single byte (both replaced).
_VALID = (
    "[0-7][0-9A-F]"
    "|(?:C[2-9A-F]|D[0-9A-F])[89AB][0-9A-F]"
    "|E0[AB][0-9A-F][89AB][0-9A-F]"
    "|(?:E[1-9A-C]|E[EF])[89AB][0-9A-F][89AB][0-9A-F]"
    "|ED[89][0-9A-F][89AB][0-9A-F]"
    "|F0[9AB][0-9A-F](?:[89AB][0-9A-F]){2}"
    "|F[1-3](?:[89AB][0-9A-F]){3}"
    "|F48[0-9A-F](?:[89AB][0-9A-F]){2}"
)
_PARTIAL = (
    "E0[AB][0-9A-F]"
    "|(?:E[1-9A-C]|E[EF])[89AB][0-9A-F]"
    "|ED[89][0-9A-F]"
    "|F0[9AB][0-9A-F](?:[89AB][0-9A-F])?"
    "|F[1-3](?:[89AB][0-9A-F]){1,2}"
    "|F48[0-9A-F](?:[89AB][0-9A-F])?"
)
DECODED_VALUE = (
    "decode(unhex(replace(regexp_replace(regexp_replace(hex(value), "
    f"'({_VALID})|({_PARTIAL}|..)', '\\1_\\2;', 'g'), '_[0-9A-F]+;', 'EFBFBD', 'g'), '_;', '')))"
)

# Subscribed records (default topics), each identity once in its earliest landing,
# decoded and tokenized; then one row per word.
SUBSCRIBED_WORDS = f"""
WITH recs AS (
  SELECT * EXCLUDE (copy_no) FROM (
    SELECT *, row_number() OVER (PARTITION BY topic, "partition", "offset" ORDER BY landed_at) AS copy_no
    FROM topic_records WHERE topic IN ('chat-in-0', 'chat-in-1')
  ) WHERE copy_no = 1
), lines AS (
  SELECT topic, "partition", "offset", landed_at, "timestamp", value AS payload,
         CASE WHEN value IS NULL THEN NULL ELSE {DECODED_VALUE} END AS txt
  FROM recs
), toks AS (
  SELECT *, CASE WHEN txt IS NULL THEN []::VARCHAR[]
                 WHEN txt = '' THEN ['']
                 WHEN rtrim(txt, ' ') = '' THEN []::VARCHAR[]
                 ELSE string_split(rtrim(txt, ' '), ' ') END AS parts
  FROM lines
), words AS (
  SELECT topic, "partition", "offset", landed_at, "timestamp",
         unnest(parts) AS word, generate_subscripts(parts, 1) - 1 AS pos
  FROM toks
)
"""

SOURCE_TOPICS = SUBSCRIBED_WORDS + """
SELECT r.topic, r."partition", r."offset", r."key", r.value, r."timestamp", r."timestampType" FROM recs r
"""

DECODE_PAYLOAD = SUBSCRIBED_WORDS + """
SELECT topic, "partition", "offset", txt AS value, "timestamp" FROM lines
"""

SPLIT_WORDS = SUBSCRIBED_WORDS + """
SELECT topic, "partition", "offset", parts AS words, CAST(len(parts) AS INTEGER) AS n_words FROM toks
"""

EXPLODE_WORDS = SUBSCRIBED_WORDS + """
SELECT topic, "partition", "offset", CAST(pos AS INTEGER) AS pos, word, "timestamp" FROM words
"""

COUNT_WORDS = SUBSCRIBED_WORDS + """
SELECT word, "timestamp", count(*) AS word_count FROM words GROUP BY word, "timestamp"
"""

WORD_TOTALS = SUBSCRIBED_WORDS + """
SELECT word, count(*) AS occurrences, count(DISTINCT "timestamp") AS timestamps,
       min("timestamp") AS first_seen, max("timestamp") AS last_seen
FROM words GROUP BY word
"""

BACKFILL_TIME_RANGE = SUBSCRIBED_WORDS + """
SELECT word, "timestamp", count(*) AS word_count FROM words
WHERE "timestamp" >= TIMESTAMPTZ '2026-03-02 01:00:00+00' AND "timestamp" < TIMESTAMPTZ '2026-03-02 02:00:00+00'
GROUP BY word, "timestamp"
"""

REJECT_INVALID_ROWS = SUBSCRIBED_WORDS + """
, counts AS (SELECT word, count(*) AS n FROM words GROUP BY word, "timestamp")
SELECT word, CASE WHEN n <= 2147483647 THEN CAST(n AS INTEGER) END AS word_count,
       CASE WHEN word IS NULL OR n > 2147483647 THEN 'null_field'
            WHEN length(word) > 45 THEN 'word_too_long'
            WHEN contains(word, chr(0)) THEN 'nul_character' END AS reason
FROM counts
"""

PRODUCER_ERASURE = SUBSCRIBED_WORDS + """
, erased AS (SELECT DISTINCT topic, "partition", "offset" FROM topic_records WHERE "key" = 'hub-0000-7c1e'::BLOB)
, counts AS (
  SELECT word, "timestamp", count(*) AS old_count, count(*) - count(e."offset") AS new_count
  FROM words LEFT JOIN erased e USING (topic, "partition", "offset") GROUP BY ALL
)
SELECT * FROM counts WHERE old_count <> new_count
"""
