"""DuckDB reference queries for the jobs in ``lexicons``."""

from lexmine.plans import inputs_sql as sql
from lexmine.settings import PREVIEW, PROSE, Settings

_POSITION_IN_SHARD = (
    "row_number() OVER (PARTITION BY shard_id ORDER BY freq DESC, word) AS position"
)
_RANKED_SUMS = f"SELECT *, {sql.POSITION} FROM (SELECT word, sum(freq)::BIGINT AS freq FROM words GROUP BY word)"

DISCOVER_WORDS = f"WITH {sql.SHARD_WORDS} {_RANKED_SUMS}"

DISCOVER_WORDS_GLOBAL = f"WITH {sql.FEED_WORDS} SELECT word, freq, cohesion, freedom, {sql.POSITION} FROM words"

TOP_WORDS = f"WITH {sql.discovery_ctes(sql.sharded_records_cte(), PREVIEW)} {_RANKED_SUMS} QUALIFY position <= 1000"

DISCOVER_WORDS_BY_BOOK = f"""
WITH {sql.discovery_ctes(sql.BOOK_RECORDS, PROSE)}
SELECT shard_id AS book_id, word, freq, {_POSITION_IN_SHARD} FROM words"""

DISCOVER_WORDS_BY_CATEGORY = f"""
WITH {sql.discovery_ctes(sql.records("dense_rank() OVER (ORDER BY category)"))}
SELECT category, word, freq, {_POSITION_IN_SHARD}
FROM words JOIN (SELECT DISTINCT shard_id, category FROM records) USING (shard_id)"""

DISCOVER_WORDS_WITHIN_PHRASES = f"""
WITH phrases AS MATERIALIZED (
    SELECT row_number() OVER () AS phrase_no, phrase
    FROM (SELECT unnest(regexp_extract_all(body, '[{sql.WORD_CHAR_CLASS}]+')) AS phrase FROM adverts)),
{sql.records("0", "phrases", "phrase_no", "phrase")},
{sql.occurrences(text="id")},
{sql.words(edge="'edge ' || id")}
SELECT word, freq, cohesion, freedom FROM words"""

DISCOVER_WORDS_FOLDED = f"""
WITH written AS (
    SELECT line_id, list_filter(string_split(coalesce(body, ''), ''),
                                lambda c: regexp_matches(c, '[{sql.WORD_CHAR_CLASS}０-９Ａ-Ｚａ-ｚ]')) AS kept
    FROM adverts),
folded AS (
    SELECT line_id, lower(array_to_string(list_transform(kept, lambda c: chr(unicode(c) % 65248)), '')) AS body
    FROM written),
written_chars AS (
    SELECT row_number() OVER w AS pos, string_agg(ch, '') OVER (w ROWS BETWEEN CURRENT ROW AND 7 FOLLOWING) AS ahead
    FROM (SELECT line_id, unnest(kept) AS ch, unnest(range(len(kept))) AS place FROM written)
    WINDOW w AS (ORDER BY line_id, place)),
{sql.discovery_ctes(sql.records(source="folded"))},
spellings AS (
    SELECT word, freq, left(ahead, len) AS spelling, count(*) AS uses
    FROM words JOIN occurrences ON gram = word JOIN written_chars USING (pos) GROUP BY ALL)
SELECT word, freq, count(*) AS spellings, first(spelling ORDER BY uses DESC, spelling) AS usual_spelling
FROM spellings GROUP BY ALL"""

DISCOVER_WORDS_RECOUNTED = f"""
WITH {sql.SHARD_WORDS},
accepted AS (SELECT word, sum(freq)::BIGINT AS accepted_freq, count(*) AS accepted_shards FROM words GROUP BY word)
SELECT word, sum(freq)::BIGINT AS freq, accepted_freq, accepted_shards, count(*) AS present_shards
FROM accepted JOIN counts ON gram = word GROUP BY ALL"""

DISCOVER_LONG_WORDS = f"""
WITH {sql.discovery_ctes(sql.records(), Settings(max_len=32))}
SELECT word, freq, cohesion, freedom FROM words WHERE length(word) > 8"""
