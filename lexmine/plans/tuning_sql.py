"""DuckDB reference queries for the jobs in ``tuning``."""

from lexmine.plans import inputs_sql as sql
from lexmine.settings import Settings

SHARD_LOSS_REPORT = f"""
SELECT word, sharded_freq, global_freq,
       CASE WHEN sharded_freq IS NULL THEN 'lost' WHEN global_freq IS NULL THEN 'shard_only'
            WHEN sharded_freq < global_freq THEN 'undercounted' ELSE 'same' END AS status
FROM (WITH {sql.SHARD_WORDS} SELECT word, sum(freq)::BIGINT AS sharded_freq FROM words GROUP BY word)
FULL JOIN (WITH {sql.FEED_WORDS} SELECT word, freq AS global_freq FROM words) USING (word)"""

_WORDS_AT_EACH_SIZE = " UNION ALL ".join(
    f"""(WITH {sql.discovery_ctes(sql.sharded_records_cte(size))}
         SELECT {size}::BIGINT AS shard_bytes, shard_id, word, freq
         FROM (SELECT DISTINCT shard_id FROM records) LEFT JOIN words USING (shard_id))"""
    for size in (500_000, 1_000_000, 4_444_444)
)

SHARD_SIZE_SWEEP = f"""
SELECT shard_bytes, count(DISTINCT shard_id) AS shards, count(DISTINCT word) AS words,
       coalesce(sum(freq), 0)::BIGINT AS total_freq, count(DISTINCT word) FILTER (sizes = 1) AS only_here
FROM (SELECT unnest([500000, 1000000, 4444444])::BIGINT AS shard_bytes)
LEFT JOIN (SELECT *, count(DISTINCT shard_bytes) OVER (PARTITION BY word) AS sizes FROM ({_WORDS_AT_EACH_SIZE}))
USING (shard_bytes) GROUP BY shard_bytes"""

THRESHOLD_SWEEP = f"""
WITH {sql.discovery_ctes(sql.records(), Settings(min_count=4, min_cohesion=40))},
grid AS (
    SELECT *, unnest([1.5, 1.9, 2.0, 2.1])::DOUBLE AS min_freedom
    FROM (SELECT *, unnest([40, 50, 60]) AS min_cohesion
          FROM (SELECT *, unnest([4, 10, 12]) AS min_count FROM (SELECT unnest([6, 8]) AS max_len))))
SELECT max_len, min_count, min_cohesion, min_freedom, count(word) AS words,
       coalesce(sum(freq), 0)::BIGINT AS total_freq,
       count(*) FILTER (word IN (SELECT word FROM known_words)) AS known
FROM grid LEFT JOIN words
ON length(word) <= max_len AND freq >= min_count AND cohesion >= min_cohesion AND freedom > min_freedom
GROUP BY max_len, min_count, min_cohesion, min_freedom"""

GATE_FUNNEL = f"""
WITH {sql.FEED_WORDS}
SELECT length(gram)::INT AS gram_len, {sql.script("gram")} AS script, count(*) AS seen, count(cohesion) AS frequent,
       count(*) FILTER (cohesion >= 60) AS cohesive, count(*) FILTER (cohesion >= 60 AND freedom > 1.5) AS accepted
FROM counts LEFT JOIN scores USING (gram) WHERE length(gram) > 1 GROUP BY ALL"""

MISSED_WORD_DIAGNOSIS = f"""
WITH {sql.FEED_WORDS}
SELECT word,
       CASE WHEN word <> {sql.clean_text_expr("word")} THEN 'characters' WHEN length(word) NOT BETWEEN 2 AND 8 THEN 'length'
            WHEN counts.freq IS NULL THEN 'absent' WHEN counts.freq < 12 THEN 'rare' WHEN cohesion < 60 THEN 'loose'
            WHEN left_entropy <= 1.5 THEN 'bound_left' WHEN right_entropy <= 1.5 THEN 'bound_right'
            ELSE 'found' END AS verdict,
       CASE WHEN verdict NOT IN ('characters', 'length') THEN coalesce(counts.freq, 0) END AS freq
FROM (SELECT DISTINCT word FROM known_words WHERE word IS NOT NULL)
LEFT JOIN counts ON counts.gram = word LEFT JOIN scores ON scores.gram = word"""

SPACED_TEXT_RECOVERY = rf"""
WITH {sql.discovery_ctes(sql.records("dense_rank() OVER (ORDER BY lang)", "documents", "doc_id", "text"))},
truth AS (
    SELECT shard_id, {sql.clean_text_expr("piece")} AS word
    FROM (SELECT shard_id, unnest(regexp_split_to_array(text, '[ \t\n\r]')) AS piece FROM records)
    WHERE length(word) BETWEEN 2 AND 8 GROUP BY ALL HAVING count(*) >= 12)
SELECT lang, (SELECT count(*) FROM words WHERE shard_id = g.shard_id) AS found,
       (SELECT count(*) FROM truth WHERE shard_id = g.shard_id) AS true_words,
       (SELECT count(*) FROM words JOIN truth USING (shard_id, word) WHERE shard_id = g.shard_id) AS hits
FROM (SELECT DISTINCT shard_id, lang FROM records) g"""

SEGMENTATION_SCORE = f"""
WITH RECURSIVE {sql.FEED_WORDS},
marked AS (
    SELECT id, piece_no, token, 1 + sum(length(token)) OVER (PARTITION BY id ORDER BY piece_no) - length(token) AS place
    FROM (SELECT sentence_id AS id, {sql.clean_text_expr("piece")} AS token, piece_no
          FROM (SELECT *, unnest(pieces) AS piece, unnest(range(len(pieces))) AS piece_no FROM marked_sentences))
    WHERE token <> ''),
sentences AS (SELECT id, string_agg(token, '' ORDER BY piece_no) AS clean FROM marked GROUP BY id),
{sql.tokens("sentences")},
compared AS (
    SELECT id, marked.token AS piece, tokens.token AS guess FROM marked FULL JOIN tokens USING (id, place, token)),
totals AS (
    SELECT genre, count(piece) AS marked, count(guess) AS predicted, count(*) FILTER (piece = guess) AS correct
    FROM marked_sentences LEFT JOIN compared ON id = sentence_id GROUP BY genre)
SELECT *, 2 * correct / nullif(marked + predicted, 0) AS f1 FROM totals"""
