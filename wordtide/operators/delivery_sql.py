"""DuckDB statements that state what the delivery reports return, over the same tables."""

from wordtide.operators.archive_sql import _FILE_LINES
from wordtide.operators.words_sql import DECODED_VALUE, SUBSCRIBED_WORDS

N_WORDS = """CASE WHEN {0} IS NULL THEN 0 WHEN {0} = '' THEN 1 WHEN rtrim({0}, ' ') = '' THEN 0
              ELSE len(string_split(rtrim({0}, ' '), ' ')) END"""

MISSED_RECORD_RANGES = f"""
WITH recs AS (
  SELECT * EXCLUDE (copy_no), {DECODED_VALUE} AS txt FROM (
    SELECT *, row_number() OVER (PARTITION BY topic, "partition", "offset" ORDER BY landed_at) AS copy_no FROM topic_records
  ) WHERE copy_no = 1
), seen AS (
  SELECT r.*, {N_WORDS.format("txt")} AS n_words,
         EXISTS (SELECT 1 FROM record_arrivals a
                 WHERE a.topic = r.topic AND a."partition" = r."partition" AND a."offset" = r."offset") AS received
  FROM recs r
), runs AS (
  SELECT *, sum(received::INTEGER) OVER (PARTITION BY topic, "partition" ORDER BY "offset") AS run FROM seen
)
SELECT topic, "partition", min("offset") AS first_offset, max("offset") AS last_offset, count(*) AS records,
       sum(n_words)::BIGINT AS words, min("timestamp") AS first_timestamp, max("timestamp") AS last_timestamp
FROM runs WHERE NOT received GROUP BY topic, "partition", run
"""

RESENT_FILES = _FILE_LINES + f"""
, sizes AS (SELECT file_id, count(*) AS lines, sum({N_WORDS.format("value")})::BIGINT AS words FROM lines GROUP BY file_id)
, ordered AS (
  SELECT file_id, topic, uploaded_at, first_value(file_id) OVER (PARTITION BY body ORDER BY uploaded_at, file_id) AS first_file_id
  FROM producer_files WHERE body <> ''
)
SELECT file_id, first_file_id, topic, uploaded_at, lines, words FROM ordered JOIN sizes USING (file_id) WHERE file_id <> first_file_id
"""

TRENDING_WORDS = SUBSCRIBED_WORDS + """
, c AS (SELECT date_trunc('hour', "timestamp") AS hour, word, count(*) AS n FROM words GROUP BY ALL)
, t AS (SELECT hour, sum(n)::HUGEINT AS total FROM c GROUP BY hour)
, g AS (
  SELECT c.hour, c.word, c.n, coalesce(p.n, 0) AS pn, t.total, pt.total AS ptotal
  FROM c JOIN t ON t.hour = c.hour JOIN t pt ON pt.hour = c.hour - INTERVAL 1 HOUR
  LEFT JOIN c p ON p.word = c.word AND p.hour = c.hour - INTERVAL 1 HOUR
), r AS (
  SELECT *, row_number() OVER (PARTITION BY hour ORDER BY n * ptotal - pn * total DESC, word) AS "rank" FROM g WHERE n * ptotal > pn * total
)
SELECT hour, "rank"::INTEGER AS "rank", word, n AS occurrences, pn AS previous_occurrences,
       n / total::DOUBLE - pn / ptotal::DOUBLE AS rise
FROM r WHERE "rank" <= 20
"""

REREAD_RECORD_RANGES = f"""
WITH recs AS (
  SELECT topic, "partition", "offset", {N_WORDS.format("txt")} AS n_words FROM (
    SELECT *, {DECODED_VALUE} AS txt, row_number() OVER (PARTITION BY topic, "partition", "offset" ORDER BY landed_at) AS copy_no FROM topic_records
  ) WHERE copy_no = 1
), steps AS (
  SELECT *, lag(next_offset) OVER (PARTITION BY group_id, topic, "partition" ORDER BY committed_at, next_offset) AS start FROM committed_offsets
), reads AS (
  SELECT * FROM steps JOIN (SELECT topic, "partition", max("offset") AS last FROM recs GROUP BY ALL) USING (topic, "partition")
  WHERE next_offset > start AND next_offset <= last + 1
), covered AS (
  SELECT g.group_id, r.topic, r."partition", r."offset", r.n_words, count(reads.start) AS reads
  FROM recs r JOIN (SELECT DISTINCT group_id, topic, "partition" FROM reads) g USING (topic, "partition")
  LEFT JOIN reads ON reads.group_id = g.group_id AND reads.topic = r.topic AND reads."partition" = r."partition"
                 AND r."offset" >= reads.start AND r."offset" < reads.next_offset
  GROUP BY ALL
), runs AS (
  SELECT *, row_number() OVER (PARTITION BY group_id, topic, "partition" ORDER BY "offset")
          - row_number() OVER (PARTITION BY group_id, topic, "partition", reads ORDER BY "offset") AS run
  FROM covered
)
SELECT group_id, topic, "partition", min("offset") AS first_offset, max("offset") AS last_offset, reads, count(*) AS records,
       (sum(n_words) * (reads - 1))::BIGINT AS extra_words
FROM runs WHERE reads > 1 GROUP BY group_id, topic, "partition", reads, run
"""
