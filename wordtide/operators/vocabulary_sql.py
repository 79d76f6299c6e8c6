"""DuckDB statements that state what the reports on words and producers return, over the same tables."""

from wordtide.operators.delivery_sql import N_WORDS
from wordtide.operators.words_sql import SUBSCRIBED_WORDS

SPELLING_VARIANTS = SUBSCRIBED_WORDS + """
, vocabulary AS (SELECT word, count(*) AS n FROM words GROUP BY word)
, gaps AS (
  SELECT word, length(word) AS size, i, left(word, i) || substr(word, i + 2) AS rest
  FROM (SELECT word, unnest(range(length(word))) AS i FROM vocabulary)
), pairs AS (
  SELECT a.word AS one, b.word AS two FROM gaps a JOIN gaps b USING (size, i, rest) WHERE a.word < b.word
  UNION SELECT gaps.word, v.word FROM gaps JOIN vocabulary v ON v.word = rest
), counted AS (
  SELECT one, two, a.n AS n1, b.n AS n2, a.n > b.n OR (a.n = b.n AND one < two) AS first
  FROM pairs JOIN vocabulary a ON a.word = one JOIN vocabulary b ON b.word = two
)
SELECT CASE WHEN first THEN one ELSE two END AS word, CASE WHEN first THEN two ELSE one END AS variant,
       greatest(n1, n2) AS occurrences, least(n1, n2) AS variant_occurrences
FROM counted
"""

WORD_COLLOCATIONS = SUBSCRIBED_WORDS + """
, pairs AS (
  SELECT a.word AS first_word, b.word AS second_word, count(*)::DOUBLE AS o
  FROM words a JOIN words b ON a.topic = b.topic AND a."partition" = b."partition" AND a."offset" = b."offset" AND b.pos = a.pos + 1
  GROUP BY ALL
), cells AS (
  SELECT *, sum(o) OVER (PARTITION BY first_word) AS r, sum(o) OVER (PARTITION BY second_word) AS c, sum(o) OVER () AS n FROM pairs
), scored AS (
  SELECT first_word, second_word, o::BIGINT AS occurrences, r * c / n AS expected, 2 * (
    o * ln(o / (r * c / n))
    + CASE WHEN r > o THEN (r - o) * ln((r - o) / (r * (n - c) / n)) ELSE 0 END
    + CASE WHEN c > o THEN (c - o) * ln((c - o) / ((n - r) * c / n)) ELSE 0 END
    + CASE WHEN n - r - c + o > 0 THEN (n - r - c + o) * ln((n - r - c + o) / ((n - r) * (n - c) / n)) ELSE 0 END) AS score
  FROM cells
)
SELECT * FROM scored WHERE occurrences >= 5 AND occurrences > expected AND score >= 10.83
"""

PRODUCER_SESSIONS = SUBSCRIBED_WORDS + f"""
, sent AS (
  SELECT "key", r."timestamp", {N_WORDS.format("txt")} AS n_words
  FROM recs r JOIN lines l USING (topic, "partition", "offset") WHERE "key" IS NOT NULL
), marked AS (
  SELECT *, coalesce("timestamp" - lag("timestamp") OVER (PARTITION BY "key" ORDER BY "timestamp") > INTERVAL 5 MINUTE, false) AS opens FROM sent
), numbered AS (
  SELECT *, sum(opens::INTEGER) OVER (PARTITION BY "key" ORDER BY "timestamp") AS session FROM marked
)
SELECT "key", min("timestamp") AS session_start, max("timestamp") AS session_end, count(*) AS records, sum(n_words)::BIGINT AS words
FROM numbered GROUP BY "key", session
"""
