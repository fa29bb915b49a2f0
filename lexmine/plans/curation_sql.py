"""DuckDB reference queries for the jobs in ``curation``."""

from lexmine.plans import inputs_sql as sql

_WORD_OCCURRENCES = f"""{sql.FEED_WORDS},
    found AS MATERIALIZED (SELECT word, freq, occurrences.* FROM words JOIN occurrences ON gram = word)"""

NEW_WORDS = f"""
WITH {_WORD_OCCURRENCES}
SELECT word, freq, min(id) AS first_line_id, {sql.script("word")} AS script
FROM found WHERE word NOT IN (SELECT {sql.clean_text_expr("word")} FROM known_words) GROUP BY word, freq"""

DOMAIN_TERMS = f"""
WITH in_books AS (
    WITH {sql.BOOK_RECORDS}, {sql.occurrences()}
    SELECT gram, count(*) AS uses FROM occurrences GROUP BY gram),
{sql.FEED_WORDS}
SELECT word, freq, coalesce(uses, 0) AS book_freq,
       ((freq + 1) / (SELECT n + 1 FROM lengths))
       / ((book_freq + 1) / (SELECT coalesce(sum(uses), 0) + 1 FROM in_books WHERE length(gram) = 1)) AS rate_ratio
FROM words LEFT JOIN in_books ON gram = word"""

BOUNDARY_ARTIFACTS = f"""
WITH {_WORD_OCCURRENCES},
origins AS MATERIALIZED (
    SELECT raw_place, row_number() OVER (ORDER BY line_id, raw_place) AS pos
    FROM (SELECT line_id, unnest(string_split(body, '')) AS ch, unnest(range(length(body))) AS raw_place FROM adverts)
    WHERE regexp_matches(ch, '[{sql.WORD_CHAR_CLASS}]'))
SELECT word, freq, count(*) FILTER (inside AND b.raw_place - a.raw_place = len - 1) AS intact,
       count(*) FILTER (inside AND b.raw_place - a.raw_place > len - 1) AS across_deleted,
       count(*) FILTER (NOT inside) AS across_rows
FROM found JOIN origins a ON a.pos = found.pos JOIN origins b ON b.pos = found.pos + len - 1 GROUP BY ALL"""

WORD_SELLER_SPREAD = f"""
WITH {_WORD_OCCURRENCES},
used AS (
    SELECT word, freq, ad_id, seller_id, count(seller_id) OVER (PARTITION BY word, seller_id) AS uses
    FROM found JOIN adverts ON line_id = id)
SELECT word, freq, count(DISTINCT ad_id) AS ads, count(DISTINCT seller_id) AS sellers,
       first(seller_id ORDER BY uses DESC, seller_id) AS top_seller_id, nullif(max(uses), 0) / freq AS top_share
FROM used GROUP BY word, freq"""

NESTED_WORDS = f"""
WITH {_WORD_OCCURRENCES},
covers AS (SELECT unnest(range(pos, pos + len)) AS pos, pos + len AS beyond, len FROM found),
free AS (
    SELECT word FROM found ANTI JOIN covers
    ON covers.pos = found.pos AND covers.len > found.len AND beyond >= found.pos + found.len)
SELECT a.word, a.freq, count(b.word) AS containers, first(b.word ORDER BY b.freq DESC, b.word) AS top_container,
       (SELECT count(*) FROM free WHERE free.word = a.word) AS free_freq
FROM words a LEFT JOIN words b ON contains(b.word, a.word) AND b.word <> a.word GROUP BY a.word, a.freq"""

PARTICLE_EDGE_WORDS = f"""
WITH {sql.FEED_WORDS},
particles AS (
    SELECT coalesce(string_agg(word, ''), '') FROM known_words WHERE word_class = 'stop' AND length(word) = 1),
cores AS (SELECT word, freq, trim(word, (FROM particles)) AS core FROM words)
SELECT cores.*, words.freq AS core_freq, EXISTS (FROM known_words k WHERE k.word = cores.word) AS listed
FROM cores LEFT JOIN words ON words.word = core WHERE core <> cores.word"""

WORD_CONCORDANCE = f"""
WITH {_WORD_OCCURRENCES},
contexts AS MATERIALIZED (
    SELECT pos,
           coalesce(string_agg(ch, '') OVER (ORDER BY pos ROWS BETWEEN 10 PRECEDING AND 1 PRECEDING), '') AS behind,
           coalesce(string_agg(ch, '') OVER (ORDER BY pos ROWS BETWEEN 1 FOLLOWING AND 10 FOLLOWING), '') AS ahead
    FROM chars),
examples AS (
    SELECT *, (row_number() OVER (PARTITION BY word ORDER BY pos))::INT AS example_no
    FROM found QUALIFY example_no <= 3)
SELECT word, example_no, id AS line_id, place AS pos, a.behind AS left_text, b.ahead AS right_text
FROM examples e JOIN contexts a ON a.pos = e.pos JOIN contexts b ON b.pos = e.pos + len - 1"""
