"""DuckDB reference queries for the ``upkeep`` jobs, each computed as a single batch."""

from lexmine.plans import inputs_sql as sql

DISCOVER_WORDS_RESUME = f"""
WITH {sql.SHARD_WORDS}
SELECT word, sum(freq)::BIGINT AS freq, count(*) AS shards FROM words GROUP BY word"""

LEXICON_WEEKLY_UPSERT = f"""
WITH {sql.discovery_ctes(sql.records("date_trunc('week', received_at)::DATE"))}
SELECT word, sum(freq)::BIGINT AS freq, count(*) AS weeks, min(shard_id) AS first_week, max(shard_id) AS last_week
FROM words GROUP BY word"""

DICTIONARY_REFRESH = f"""
WITH {sql.FEED_WORDS},
entries AS (SELECT word, max(weight) AS old_weight FROM known_words WHERE word IS NOT NULL GROUP BY word),
verdicts AS (
    SELECT candidate AS word, last(is_word ORDER BY reviewed_at, review_id) AS is_word
    FROM word_reviews WHERE is_word IS NOT NULL GROUP BY candidate)
SELECT word, coalesce(freq, old_weight) AS weight,
       CASE WHEN freq IS NULL THEN 'kept' WHEN entries.word IS NULL THEN 'added' ELSE 'updated' END AS status
FROM entries FULL JOIN words USING (word) LEFT JOIN verdicts USING (word) WHERE is_word IS NOT FALSE"""

NGRAM_COUNTS_APPLY_CHANGES = f"""
WITH earlier AS (
    SELECT ad_id, body FROM adverts QUALIFY row_number() OVER (PARTITION BY ad_id ORDER BY line_id DESC) = 1),
changes AS (
    SELECT * FROM advert_changes WHERE change_kind IN ('upsert', 'delete')
    QUALIFY row_number() OVER (PARTITION BY ad_id ORDER BY changed_at DESC, change_id DESC) = 1),
versions AS (
    SELECT 'old' AS version, * FROM earlier
    UNION ALL SELECT 'new', * FROM earlier ANTI JOIN changes USING (ad_id)
    UNION ALL SELECT 'new', ad_id, body FROM changes WHERE change_kind = 'upsert'),
{sql.records("version", "versions", "ad_id")}, {sql.occurrences(text="shard_id, id")}
SELECT gram, count(*) FILTER (shard_id = 'old') AS old_freq, count(*) FILTER (shard_id = 'new') AS new_freq
FROM occurrences GROUP BY gram HAVING old_freq <> new_freq AND greatest(old_freq, new_freq) >= 12"""
