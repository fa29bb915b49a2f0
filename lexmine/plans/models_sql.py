"""DuckDB reference query for ``learn_thresholds``, the only job in ``models`` with an exact expected result."""

from lexmine.plans import inputs_sql as sql

LEARN_THRESHOLDS = f"""
WITH {sql.FEED_WORDS},
labels AS (
    SELECT candidate AS gram, avg(is_word::INT) > 0.5 AS is_true
    FROM (SELECT DISTINCT * FROM word_reviews) GROUP BY candidate HAVING avg(is_word::INT) <> 0.5),
tried AS (
    SELECT *, cohesion >= min_cohesion AND freedom > min_freedom AS accepted
    FROM (SELECT *, unnest(range(5, 31)) / 10 AS min_freedom
          FROM (SELECT *, unnest(range(10, 201, 10))::INT AS min_cohesion FROM scores JOIN labels USING (gram)))),
outcomes AS (
    SELECT length(gram)::INT AS gram_len, min_cohesion, min_freedom, count(*) AS examples,
           2 * count(*) FILTER (accepted AND is_true) / (count(*) FILTER (accepted) + count(*) FILTER (is_true)) AS f1
    FROM tried GROUP BY ALL HAVING bool_or(is_true))
FROM outcomes
QUALIFY row_number() OVER (PARTITION BY gram_len ORDER BY f1 DESC, min_freedom DESC, min_cohesion DESC) = 1"""
