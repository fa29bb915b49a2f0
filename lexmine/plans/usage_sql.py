"""DuckDB reference queries for the ``usage`` jobs."""

from lexmine.plans import inputs_sql as sql

_WORD_OCCURRENCES = f"""{sql.FEED_WORDS},
    found AS (SELECT word, freq AS overall, occurrences.*, category, posted_at::DATE AS day
              FROM words JOIN occurrences ON gram = word JOIN adverts ON line_id = id)"""

_SEQUENCES = f"""{sql.FEED_WORDS}, {sql.tokens()},
    sequences AS MATERIALIZED (
        SELECT id, token AS word, row_number() OVER (PARTITION BY id ORDER BY place) AS place
        FROM tokens WHERE length(token) > 1)"""

WORD_INDEX = f"""
WITH {_WORD_OCCURRENCES}
SELECT word, id AS line_id, count(*) AS hits, list(place::INT ORDER BY place) AS positions
FROM found WHERE inside GROUP BY ALL"""

WORD_COMPLETIONS = f"""
WITH {sql.FEED_WORDS},
entries AS (SELECT left(word, unnest(generate_series(1, length(word)))) AS prefix, word, freq FROM words)
SELECT prefix, word, (row_number() OVER (PARTITION BY prefix ORDER BY freq DESC, word))::INT AS position, freq,
       count(*) OVER (PARTITION BY prefix) AS matches
FROM entries QUALIFY position <= 10"""

ADVERT_KEYWORDS = f"""
WITH RECURSIVE {_SEQUENCES},
scored AS (
    SELECT *, tf * ln((SELECT count(*) FROM adverts) / count(*) OVER (PARTITION BY word)) AS score
    FROM (SELECT id AS line_id, word, count(*) AS tf FROM sequences GROUP BY ALL))
SELECT line_id, word,
       (row_number() OVER (PARTITION BY line_id ORDER BY round(score, 6) DESC, word))::INT AS position, tf, score
FROM scored QUALIFY position <= 5"""

CATEGORY_KEYWORDS = f"""
WITH {_WORD_OCCURRENCES},
sizes AS (SELECT category, sum(length(clean)) AS size, sum(size) OVER () AS n FROM records GROUP BY category),
uses AS (SELECT category, word, overall, count(*) AS freq FROM found GROUP BY ALL),
scored AS (
    SELECT uses.*, freq * n AS observed, overall * size AS expected, freq * ln(observed / expected) AS score
    FROM uses JOIN sizes ON uses.category IS NOT DISTINCT FROM sizes.category)
SELECT category, word,
       (row_number() OVER (PARTITION BY category ORDER BY round(score, 6) DESC, word))::INT AS position, freq, score
FROM scored WHERE observed > expected QUALIFY position <= 20"""

HOT_WORDS_DAILY = f"""
WITH {_WORD_OCCURRENCES},
daily AS MATERIALIZED (SELECT day, word, count(*) AS freq FROM found WHERE day IS NOT NULL GROUP BY ALL),
scored AS (
    SELECT a.day, a.word, a.freq, coalesce(sum(b.freq), 0)::BIGINT AS prior_freq, 7 * a.freq / (prior_freq + 7) AS score
    FROM daily a LEFT JOIN daily b ON a.word = b.word AND a.day - b.day BETWEEN 1 AND 7 GROUP BY a.day, a.word, a.freq)
SELECT day, word,
       (row_number() OVER (PARTITION BY day ORDER BY score DESC, word))::INT AS position, freq, prior_freq, score
FROM scored QUALIFY position <= 10"""

WORD_COOCCURRENCE = f"""
WITH RECURSIVE {_SEQUENCES},
pairs AS MATERIALIZED (
    SELECT least(a.word, b.word) AS word_a, greatest(a.word, b.word) AS word_b, count(*) AS meetings
    FROM (SELECT id, word, place + unnest([1, 2, 3, 4]) AS place FROM sequences) a JOIN sequences b USING (id, place)
    WHERE a.word <> b.word GROUP BY ALL),
involved AS (
    SELECT word, sum(meetings) AS m FROM (SELECT unnest([word_a, word_b]) AS word, meetings FROM pairs) GROUP BY word)
SELECT word_a, word_b, meetings, ln(4 * (SELECT sum(meetings) FROM pairs) * meetings / (a.m * b.m)) AS pmi
FROM pairs JOIN involved a ON a.word = word_a JOIN involved b ON b.word = word_b WHERE meetings >= 12"""

WORD_CENTRALITY = f"""
WITH RECURSIVE {_SEQUENCES},
adjacent AS (
    SELECT unnest([a.word, b.word]) AS word, unnest([b.word, a.word]) AS other
    FROM sequences a JOIN sequences b ON a.id = b.id AND a.place + 1 = b.place AND a.word <> b.word),
edges AS MATERIALIZED (
    SELECT word, other, count(*) / sum(count(*)) OVER (PARTITION BY word) AS share FROM adjacent GROUP BY word, other),
ranks AS (
    SELECT 0 AS step, word, 0::BIGINT AS links, 1::DOUBLE AS score FROM words
    UNION ALL
    SELECT step + 1, other, count(*), 0.15 + 0.85 * sum(score * share)
    FROM ranks JOIN edges USING (word) WHERE step < 20 GROUP BY step, other)
SELECT word, coalesce(links, 0) AS links, coalesce(score, 0.15) AS score
FROM words LEFT JOIN (FROM ranks WHERE step = 20) USING (word)"""
