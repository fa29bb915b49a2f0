"""DuckDB reference queries for the jobs in ``saved_runs``."""

from lexmine.plans import inputs_sql as sql

_RUN_WORDS = "run_words AS (SELECT run_id, word, sum(freq)::BIGINT AS freq FROM valid_lines GROUP BY ALL)"

MERGE_WORD_COUNTS = f"WITH {sql.SAVED_LINES} SELECT word, freq, runs FROM merged"

RANK_WORDS = f"""
WITH {sql.SAVED_LINES}
SELECT word, freq, {sql.POSITION}, sum(freq) OVER (ORDER BY freq DESC, word) / sum(freq) OVER () AS running_share
FROM merged"""

WRITE_LEXICON = f"""
WITH {sql.SAVED_LINES}, {_RUN_WORDS}
SELECT run_id, row_number() OVER (PARTITION BY run_id ORDER BY freq DESC, word) AS position,
       '(' || freq || ',' || word || ')' AS line
FROM run_words"""

LEXICON_RUN_AUDIT = f"""
WITH {sql.SAVED_LINES},
checked AS (
    SELECT run_id, word, count(*) OVER (PARTITION BY run_id, word) > 1 AS repeated,
           freq > lag(freq) OVER (PARTITION BY run_id ORDER BY file_no, line_no) AS rises
    FROM valid_lines),
faults AS (
    SELECT run_id, lines, lines - count(word) AS invalid, count(DISTINCT word) FILTER (repeated) AS repeated_words,
           count(*) FILTER (rises) AS order_breaks, missing_files
    FROM (SELECT run_id, count(*) AS lines,
                 greatest(max(file_no)::BIGINT + 1, 0) - count(DISTINCT file_no) FILTER (file_no >= 0) AS missing_files
          FROM all_lines GROUP BY run_id)
    LEFT JOIN checked USING (run_id) GROUP BY run_id, lines, missing_files)
SELECT *, invalid + repeated_words + order_breaks + missing_files = 0 AS sound FROM faults"""

LEXICON_RUN_DIFF = f"""
WITH {sql.SAVED_LINES}, {_RUN_WORDS},
runs AS (
    SELECT run_id, lag(run_id) OVER (ORDER BY run_id) AS previous_run_id FROM (SELECT DISTINCT run_id FROM all_lines)
    QUALIFY previous_run_id IS NOT NULL),
older AS (SELECT runs.*, word, freq AS old_freq FROM runs JOIN run_words ON run_words.run_id = previous_run_id),
newer AS (SELECT runs.*, word, freq AS new_freq FROM runs JOIN run_words USING (run_id))
SELECT run_id, word, previous_run_id, old_freq, new_freq,
       CASE WHEN old_freq IS NULL THEN 'added' WHEN new_freq IS NULL THEN 'dropped'
            WHEN new_freq > old_freq THEN 'up' ELSE 'down' END AS status
FROM older FULL JOIN newer USING (run_id, previous_run_id, word)
WHERE old_freq IS DISTINCT FROM new_freq"""

SPELLING_VARIANTS = f"""
WITH {sql.SAVED_LINES},
long_words AS (SELECT word, freq FROM merged WHERE length(word) >= 3),
deletions AS (
    SELECT word, place, left(word, place - 1) || substr(word, place + 1) AS rest
    FROM (SELECT word, unnest(range(1, length(word) + 1)) AS place FROM long_words)),
near AS (
    SELECT a.word, b.word AS other FROM deletions a JOIN deletions b USING (place, rest)
    UNION SELECT word, rest FROM deletions
    UNION SELECT rest, word FROM deletions)
SELECT a.word, a.freq, first(b.word ORDER BY b.freq DESC, b.word) AS standard, max(b.freq) AS standard_freq
FROM near JOIN long_words a ON a.word = near.word JOIN long_words b ON b.word = other AND b.freq > a.freq
GROUP BY ALL"""

WORD_FAMILIES = f"""
WITH RECURSIVE {sql.SAVED_LINES},
members AS MATERIALIZED (SELECT word, freq, {sql.POSITION} FROM merged WHERE length(word) BETWEEN 2 AND 8),
parts AS (
    SELECT DISTINCT word, substr(word, place, len) AS part
    FROM (SELECT *, unnest(range(2, 8)) AS len FROM (SELECT word, unnest(range(1, 8)) AS place FROM members))
    WHERE part IN (SELECT word FROM members)),
links AS MATERIALIZED (SELECT word, part AS other FROM parts UNION SELECT part, word FROM parts),
reached AS (
    SELECT word, position AS origin FROM members
    UNION
    SELECT other, origin
    FROM reached JOIN links USING (word) JOIN members ON members.word = other AND position > origin),
families AS (SELECT word, min(origin) AS origin FROM reached GROUP BY word)
SELECT own.word, best.word AS head, count(*) OVER (PARTITION BY origin) AS family_size,
       (sum(own.freq) OVER (PARTITION BY origin))::BIGINT AS family_freq
FROM families JOIN members own USING (word) JOIN members best ON best.position = origin"""
