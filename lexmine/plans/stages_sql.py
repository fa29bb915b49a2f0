"""DuckDB reference queries for the jobs in ``stages``."""

from lexmine.plans import inputs_sql as sql

CLEAN_TEXT = f"""
WITH {sql.records()}
SELECT line_id, clean, length(coalesce(body, '')) - length(clean) AS deleted FROM records"""

CLEANING_LOSS = f"""
WITH chars AS (
    SELECT line_id, unnest(string_split(body, '')) AS ch, unnest(range(length(body))) AS place FROM adverts),
placed AS (
    SELECT *, lag(ch) OVER w BETWEEN '0' AND '9' AND lead(ch) OVER w BETWEEN '0' AND '9' AS fuses
    FROM chars WINDOW w AS (PARTITION BY line_id ORDER BY place))
SELECT unicode(ch) AS code_point, count(*) AS occurrences, count(DISTINCT line_id) AS records,
       count(*) FILTER (fuses) AS between_digits
FROM placed WHERE regexp_matches(ch, '[^{sql.WORD_CHAR_CLASS}]') GROUP BY ALL"""

ASSIGN_SHARDS = f"WITH {sql.sharded_records_cte()} SELECT line_id, byte_offset, shard_id FROM records"

SHARD_LENGTHS = f"""
WITH {sql.sharded_records_cte()}
SELECT shard_id, min(line_id) AS first_line_id, max(line_id) AS last_line_id, count(*) AS records,
       sum(size)::BIGINT AS raw_bytes, sum(length(clean))::BIGINT AS total_len
FROM records GROUP BY shard_id"""

STITCH_RECORDS = f"""
WITH {sql.BOOK_RECORDS}, {sql.occurrences()}
SELECT book_id, line_no, clean, arg_min(left_ch, place) AS prev_ch, substr(arg_max(ctx, place), 2) AS next_chars
FROM records JOIN chars USING (shard_id, id) GROUP BY ALL"""

CONTEXT_WINDOWS = f"""
WITH {sql.BOOK_RECORDS}, {sql.occurrences()}
SELECT shard_id AS book_id, pos, id AS line_no, left_ch, ctx FROM chars"""

NGRAM_COUNTS = f"""
WITH {sql.BOOK_RECORDS}, {sql.occurrences()}
SELECT shard_id AS book_id, gram, count(*) AS freq FROM occurrences GROUP BY ALL"""

FREQUENT_NGRAMS = f"WITH {sql.SHARD_WORDS} SELECT shard_id, gram, freq FROM frequent"

COHESION_SCORES = f"""
WITH {sql.SHARD_WORDS}
SELECT shard_id, gram, freq, cohesion, cohesion >= 60 AS cohesive FROM scores"""

COHESIVE_CANDIDATES = f"WITH {sql.SHARD_WORDS} SELECT shard_id, gram, freq, cohesion FROM scores WHERE cohesion >= 60"

NEIGHBOR_COUNTS = f"""
WITH {sql.SHARD_WORDS}
SELECT shard_id, gram, side, neighbor, cnt FROM neighbors JOIN scores USING (shard_id, gram) WHERE cohesion >= 60"""

NEIGHBOR_ENTROPIES = f"""
WITH {sql.SHARD_WORDS}
SELECT shard_id, gram, freq, left_entropy, right_entropy FROM scores WHERE cohesion >= 60"""

LEFT_ENTROPY = f"SELECT shard_id, gram, left_entropy FROM ({NEIGHBOR_ENTROPIES})"

RIGHT_ENTROPY = f"SELECT shard_id, gram, right_entropy FROM ({NEIGHBOR_ENTROPIES})"

SHARD_WORDS = f"""
WITH {sql.SHARD_WORDS}
SELECT shard_id, word, freq, cohesion, left_entropy, right_entropy, freedom FROM words"""
