"""DuckDB reference queries for the jobs in ``segmenting``.

The iterative jobs have pure Python reference implementations in the tests.
"""

from lexmine.plans import inputs_sql as sql

SEGMENT_LONGEST_MATCH = f"""
WITH RECURSIVE {sql.FEED_WORDS}, {sql.tokens()}
SELECT line_id, coalesce(string_agg(token, ' ' ORDER BY place), '') AS segmented, count(token) AS tokens
FROM adverts LEFT JOIN tokens ON id = line_id GROUP BY line_id"""

LEXICON_COVERAGE = f"""
WITH {sql.FEED_WORDS}, {sql.DICTIONARY_WORDS},
covered AS (
    SELECT unnest(range(pos, pos + len)) AS pos, gram IN (FROM entries) AS listed
    FROM occurrences WHERE inside AND gram IN (FROM entries UNION SELECT word FROM words))
SELECT category, count(DISTINCT pos) AS chars, count(DISTINCT pos) FILTER (listed) AS covered_before,
       count(DISTINCT pos) FILTER (listed IS NOT NULL) AS covered_after
FROM adverts LEFT JOIN chars ON id = line_id LEFT JOIN covered USING (pos) GROUP BY category"""
