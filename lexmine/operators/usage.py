"""Word usage analysis: positional indexing, keyword extraction, trends and co-occurrence."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from lexmine.functions import lattice
from lexmine.operators.graph import symmetrize_edges
from lexmine.operators.joins import Lookup, total
from lexmine.operators.matching import Matcher
from lexmine.operators.ordering import top_per_group
from lexmine.operators.pair_counts import count_frequent_cooccurrences
from lexmine.operators.partitioning import repartition_for_row_count
from lexmine.session import materialize

# Scores are rounded to this many decimals for ranking, so that floating-point noise doesn't break ties.
SCORE_DECIMALS = 6


def build_word_index(records: DataFrame, id_col: str, matcher: Matcher) -> DataFrame:
    """Build a positional inverted index with ``hits`` and 1-based ``positions`` per ``word`` and record."""
    postings_type = "array<struct<word: string, positions: array<int>>>"
    matched = matcher.scan(
        records.select(id_col, "clean"),
        id_col,
        "postings",
        lattice.postings,
        postings_type,
        "word",
    )
    # A plain inline would add a filter for empty arrays, causing every record to be searched twice.
    postings = matched.select(id_col, F.inline_outer("postings")).filter(
        F.col("word").isNotNull()
    )
    return postings.select(
        "word", id_col, F.size("positions").cast("long").alias("hits"), "positions"
    )


def compute_tf_idf(sequences: DataFrame, id_col: str) -> DataFrame:
    """Compute ``tf`` and the TF-IDF ``score`` per record and ``word`` from the output of ``build_word_sequences``."""
    # Repartition by record before exploding, so counting and ranking its words needs no further shuffle.
    term_freqs = (
        repartition_for_row_count(sequences, total(sequences, F.size("words")), id_col)
        .select(id_col, F.explode("words").alias("word"))
        .groupBy(id_col, "word")
        .agg(F.count("*").alias("tf"))
    )
    doc_freqs = (
        sequences.select(F.explode(F.array_distinct("words")).alias("word"))
        .groupBy("word")
        .count()
    )
    idf_lookup = Lookup.of(
        doc_freqs.select("word", F.ln(sequences.count() / F.col("count")).alias("idf"))
    )
    return idf_lookup.join(term_freqs, ["word"]).select(
        id_col, "word", "tf", (F.col("tf") * F.col("idf")).alias("score")
    )


def extract_record_keywords(sequences: DataFrame, id_col: str, k: int = 5) -> DataFrame:
    """Return each record's top ``k`` words by TF-IDF score, with their rank in ``position``."""
    return _top_k_by_score(compute_tf_idf(sequences, id_col), id_col, k).select(
        id_col, "word", "position", "tf", "score"
    )


def extract_group_keywords(
    passages: DataFrame, group_col: str, matcher: Matcher, k: int = 20
) -> DataFrame:
    """Return each group's ``k`` most overrepresented words, with ``position``, ``freq`` and ``score``.

    The matcher's words must include their overall ``freq``. The score is ``freq * ln(freq / expected)``.
    """
    keyed_passages = passages.withColumn("_group", F.struct(group_col))
    group_sizes = Lookup.of(
        keyed_passages.groupBy("_group").agg(F.sum("size").alias("chars"))
    )
    occurrences = matcher.occurrences(passages).withColumnRenamed("freq", "overall")
    counts = occurrences.groupBy(group_col, "word", "overall").agg(
        F.count("*").alias("freq")
    )
    counts = group_sizes.join(
        counts.withColumn("_group", F.struct(group_col)), ["_group"]
    )

    observed = F.col("freq").cast("decimal(18)") * total(group_sizes.table, "chars")
    expected = F.col("overall").cast("decimal(18)") * F.col("chars")
    score = F.col("freq") * F.ln(observed.cast("double") / expected.cast("double"))
    overrepresented = counts.filter(observed > expected).withColumn("score", score)
    return _top_k_by_score(overrepresented, group_col, k).select(
        group_col, "word", "position", "freq", "score"
    )


def find_trending_words(
    passages: DataFrame,
    time_col: str,
    matcher: Matcher,
    k: int = 10,
    lookback_days: int = 7,
) -> DataFrame:
    """Return the top ``k`` words per ``day`` by frequency relative to the preceding ``lookback_days`` days."""
    dated = passages.withColumn("day", F.to_date(time_col)).filter(
        F.col("day").isNotNull()
    )
    daily_counts = (
        matcher.occurrences(dated)
        .groupBy("day", "word")
        .agg(F.count("*").alias("freq"))
    )
    # Each word has at most one row per day, so the date range bounds the window partition size.
    lookback_window = (
        Window.partitionBy("word")
        .orderBy(F.unix_date("day"))
        .rangeBetween(-lookback_days, -1)
    )
    with_prior_freq = daily_counts.withColumn(
        "prior_freq", F.zeroifnull(F.sum("freq").over(lookback_window))
    )
    scored = with_prior_freq.withColumn(
        "score", lookback_days * F.col("freq") / (F.col("prior_freq") + lookback_days)
    )
    trending = top_per_group(scored, ["day"], [F.desc("score"), "word"], k)
    return trending.select("day", "word", "position", "freq", "prior_freq", "score")


def meetings(sequences: DataFrame, reach: int) -> DataFrame:
    """Count co-occurrences (``meetings``) of distinct words within ``reach`` positions, with ``word_a < word_b``."""
    exploded = sequences.select("words", F.posexplode("words").alias("place", "word"))
    cooccurrences = exploded.select(
        "word", F.explode(F.slice("words", F.col("place") + 2, reach)).alias("other")
    ).filter("word != other")
    pair_key = [
        F.least("word", "other").alias("word_a"),
        F.greatest("word", "other").alias("word_b"),
    ]
    return cooccurrences.groupBy(pair_key).agg(F.count("*").alias("meetings"))


def compute_word_cooccurrence(
    sequences: DataFrame, reach: int = 4, min_meetings: int = 12
) -> DataFrame:
    """Compute pointwise mutual information (``pmi``) for pairs that co-occur at least ``min_meetings`` times."""
    lexicon = Lookup.of(
        sequences.select(F.explode("words").alias("word")).dropna().distinct()
    )
    if lexicon.small:
        frequent_pairs, word_cooccurrences = count_frequent_cooccurrences(
            sequences, lexicon.table, reach, min_meetings
        )
    else:
        pairs = materialize(meetings(sequences, reach))
        frequent_pairs = pairs.filter(F.col("meetings") >= min_meetings)
        word_cooccurrences = symmetrize_edges(pairs)
    marginals = Lookup.of(
        word_cooccurrences.groupBy("word").agg(F.sum("meetings").alias("involved"))
    )
    for side in "ab":
        frequent_pairs = marginals.renamed(
            word=f"word_{side}", involved=f"involved_{side}"
        ).join(frequent_pairs, [f"word_{side}"])
    total_cooccurrences = total(marginals.table, "involved") / 2
    pmi = F.ln(
        4
        * total_cooccurrences
        * F.col("meetings")
        / (F.col("involved_a").cast("double") * F.col("involved_b"))
    )
    return frequent_pairs.select("word_a", "word_b", "meetings", pmi.alias("pmi"))


def _top_k_by_score(scored: DataFrame, group_col: str, k: int) -> DataFrame:
    return top_per_group(
        scored, [group_col], [F.round("score", SCORE_DECIMALS).desc(), "word"], k
    )
