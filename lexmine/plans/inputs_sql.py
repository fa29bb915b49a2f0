"""DuckDB SQL fragments for the reference queries that validate the Spark jobs on small datasets.

Most are lists of CTEs that implement the definitions directly. They are algorithmically independent
of the Spark code: texts are fully concatenated, and every occurrence of every n-gram is enumerated.
"""

from lexmine.settings import DEFAULT, Settings

WORD_CHAR_CLASS = r"0-9A-Za-z\x{4E00}-\x{9FA5}"
POSITION = "row_number() OVER (ORDER BY freq DESC, word) AS position"


def clean_text_expr(text: str) -> str:
    """Return a SQL expression that strips non-word characters from ``text``."""
    return f"regexp_replace(coalesce({text}, ''), '[^{WORD_CHAR_CLASS}]', '', 'g')"


def script(word: str) -> str:
    """Return a SQL expression that classifies the script of ``word`` as han, digits, ascii or mixed."""
    return rf"""
        CASE WHEN regexp_full_match({word}, '[^0-9A-Za-z]+') THEN 'han'
             WHEN regexp_full_match({word}, '[0-9]+') THEN 'digits'
             WHEN regexp_full_match({word}, '[0-9A-Za-z]+') THEN 'ascii'
             ELSE 'mixed' END"""


def records(
    shard_expr: str = "0",
    source: str = "adverts",
    id_col: str = "line_id",
    text: str = "body",
) -> str:
    """Build the ``records`` CTE, which adds ``shard_id``, ``id`` and ``clean`` to the source rows."""
    return f"records AS (SELECT {shard_expr} AS shard_id, {id_col} AS id, {clean_text_expr(text)} AS clean, * FROM {source})"


def sharded_records_cte(shard_bytes: int = DEFAULT.shard_bytes) -> str:
    """Build the ``records`` CTE for the adverts, split into shards of roughly equal raw byte size."""
    return f"""
    sized AS (SELECT *, strlen(coalesce(body, '')) + 1 AS size FROM adverts),
    placed AS (
        SELECT *, (sum(size) OVER (ORDER BY line_id) - size)::BIGINT AS byte_offset,
               (sum(size) OVER ())::BIGINT AS bytes, bytes // {shard_bytes} + 1 AS shards
        FROM sized),
    {records("least(byte_offset // (bytes // shards), shards - 1)", "placed")}"""


def occurrences(max_len: int = 8, text: str = "shard_id") -> str:
    """Build the ``chars`` and ``occurrences`` CTEs, concatenating ``records`` by the partition key ``text``."""
    return f"""
    spelled AS (
        SELECT shard_id, id, unnest(string_split(clean, '')) AS ch,
               unnest(range(1, length(clean) + 1)) AS place, length(clean) AS record_len
        FROM records WHERE clean <> ''),
    chars AS MATERIALIZED (
        SELECT *, row_number() OVER w AS pos, lag(ch, 1, '') OVER w AS left_ch,
               string_agg(ch, '') OVER (w ROWS BETWEEN CURRENT ROW AND {max_len} FOLLOWING) AS ctx
        FROM spelled WINDOW w AS (PARTITION BY {text} ORDER BY id, place)),
    occurrences AS MATERIALIZED (
        SELECT shard_id, id, place, pos, len, left(ctx, len) AS gram, left_ch, substr(ctx, len + 1, 1) AS right_ch,
               place + len - 1 <= record_len AS inside
        FROM (SELECT *, unnest(range(1, least(length(ctx), {max_len}) + 1)) AS len FROM chars))"""


def words(settings: Settings = DEFAULT, edge: str = "''") -> str:
    """Build the ``counts``, ``frequent``, ``neighbors``, ``scores`` and ``words`` CTEs from ``occurrences``."""
    return f"""
    counts AS MATERIALIZED (SELECT shard_id, gram, count(*) AS freq FROM occurrences GROUP BY ALL),
    lengths AS (SELECT shard_id, sum(freq)::BIGINT AS n FROM counts WHERE length(gram) = 1 GROUP BY ALL),
    frequent AS MATERIALIZED (SELECT * FROM counts WHERE freq >= {settings.min_count}),
    cohesions AS (
        SELECT g.shard_id, g.gram, g.freq, min(g.freq::DOUBLE * n / (a.freq::DOUBLE * b.freq)) AS cohesion
        FROM (SELECT *, unnest(range(1, length(gram))) AS cut FROM frequent) g
        JOIN frequent a ON a.shard_id = g.shard_id AND a.gram = left(g.gram, cut)
        JOIN frequent b ON b.shard_id = g.shard_id AND b.gram = substr(g.gram, cut + 1)
        JOIN lengths ON lengths.shard_id = g.shard_id
        GROUP BY ALL),
    neighbors AS (
        SELECT shard_id, gram, freq, side, if(ch = '', {edge}, ch) AS neighbor, count(*) AS cnt
        FROM (SELECT *, unnest(['L', 'R']) AS side, unnest([left_ch, right_ch]) AS ch
              FROM occurrences JOIN frequent USING (shard_id, gram))
        GROUP BY ALL),
    entropies AS (
        SELECT shard_id, gram,
               sum(cnt / freq * ln(freq / cnt)) FILTER (side = 'L') AS left_entropy,
               sum(cnt / freq * ln(freq / cnt)) FILTER (side = 'R') AS right_entropy
        FROM neighbors GROUP BY ALL),
    scores AS MATERIALIZED (
        SELECT *, least(left_entropy, right_entropy) AS freedom FROM cohesions JOIN entropies USING (shard_id, gram)),
    words AS MATERIALIZED (
        SELECT * RENAME (gram AS word) FROM scores
        WHERE cohesion >= {settings.min_cohesion} AND freedom > {settings.min_freedom})"""


def discovery_ctes(records_cte: str, settings: Settings = DEFAULT) -> str:
    """Build the full chain of word discovery CTEs, from ``records`` to ``words``."""
    return f"{records_cte}, {occurrences(settings.max_len)}, {words(settings)}"


def tokens(text_table: str = "records", lexicon_table: str = "words") -> str:
    """Build the longest-match ``tokens`` CTE with ``id``, ``place`` and ``token``. Requires ``WITH RECURSIVE``."""
    return f"""
    aheads AS (
        SELECT id, place,
               string_agg(ch, '') OVER (PARTITION BY id ORDER BY place
                                        ROWS BETWEEN CURRENT ROW AND 7 FOLLOWING) AS ahead
        FROM (SELECT id, unnest(string_split(clean, '')) AS ch, unnest(range(1, length(clean) + 1)) AS place
              FROM {text_table} WHERE clean <> '')),
    longest AS MATERIALIZED (
        SELECT id, place, max(token) AS token
        FROM (SELECT id, place, left(ahead, unnest(range(1, 9))) AS token FROM aheads)
        WHERE length(token) = 1 OR token IN (SELECT word FROM {lexicon_table})
        GROUP BY ALL),
    tokens AS (
        -- The walk is sure to pass through each place that no earlier word reaches over.
        SELECT * FROM longest
        QUALIFY place >= coalesce(max(place + length(token)) OVER (
            PARTITION BY id ORDER BY place ROWS BETWEEN 8 PRECEDING AND 1 PRECEDING), 0)
        UNION
        SELECT longest.* FROM tokens JOIN longest
        ON longest.id = tokens.id AND longest.place = tokens.place + length(tokens.token))"""


FEED_WORDS = discovery_ctes(records())
SHARD_WORDS = discovery_ctes(sharded_records_cte())
BOOK_RECORDS = records("book_id", "book_lines", "line_no")
SEPARATE_BODIES = f"{records()}, {occurrences(text='id')}"

DICTIONARY_WORDS = f"""
    entries AS (SELECT DISTINCT word FROM known_words WHERE regexp_full_match(word, '[{WORD_CHAR_CLASS}]{{2,8}}'))"""

SAVED_LINES = rf"""
    all_lines AS (SELECT DISTINCT * FROM lexicon_lines),
    shaped_lines AS (
        SELECT *, try_cast(regexp_extract(line, '[0-9]+') AS BIGINT) AS freq,
               rtrim(split_part(line, ',', 2), ')') AS word
        FROM all_lines WHERE regexp_full_match(line, '\([1-9][0-9]*,[{WORD_CHAR_CLASS}]+\)')),
    valid_lines AS (SELECT * FROM shaped_lines WHERE freq <= 2147483647),
    merged AS (SELECT word, sum(freq)::BIGINT AS freq, count(DISTINCT run_id) AS runs FROM valid_lines GROUP BY word)"""
