"""Reports for deciding which discovered words to keep. Lexicons have ``word`` and ``freq`` columns."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from lexmine.functions.text import clean, phrases, script
from lexmine.functions.units import to_text
from lexmine.operators.joins import Lookup, total
from lexmine.operators.lexicon import most_frequent_value, with_dictionary_flag
from lexmine.operators.matching import Matcher
from lexmine.operators.ordering import top_per_group
from lexmine.operators.partitioning import cores, repartition_for_row_count
from lexmine.operators.passages import PAGE_BITS
from lexmine.operators.relatives import find_containing_words

# Skew threshold: the maximum number of characters of one advert or seller that is sent to a single task.
MAX_GATHERED_CHARACTERS = 1_000_000


def new_words(
    passages: DataFrame,
    id_col: str,
    words: DataFrame,
    dictionary: DataFrame,
    max_len: int,
) -> DataFrame:
    """Return words missing from the cleaned dictionary, with their ``script`` and the lowest id where each starts."""
    unknown_words = words.select("word", "freq").join(
        dictionary.select(clean("word").alias("word")).distinct(), "word", "anti"
    )
    occurrences = Matcher(unknown_words, max_len).occurrences(passages)
    return (
        occurrences.groupBy("word", "freq")
        .agg(F.min(id_col).alias(f"first_{id_col}"))
        .withColumn("script", script("word"))
    )


def domain_terms(
    passages: DataFrame, matcher: Matcher, background: DataFrame
) -> DataFrame:
    """Compare each word's relative frequency in ``passages`` with that in the passages of a background corpus.

    Adds ``background_freq`` and ``rate_ratio``. Add-one smoothing keeps the ratio finite for
    words that are missing from the background corpus.
    """
    with_counts = _with_count(
        matcher.lexicon.table, matcher.occurrences(background), "background_freq"
    )
    domain_rate = (F.col("freq") + 1) / (total(passages, "size") + 1)
    background_rate = (F.col("background_freq") + 1) / (total(background, "size") + 1)
    return with_counts.withColumn("rate_ratio", domain_rate / background_rate)


def boundary_artifacts(docs: DataFrame, text_col: str, matcher: Matcher) -> DataFrame:
    """Split each word's ``freq`` in the concatenated text into ``intact``, ``across_deleted`` and ``across_rows``."""
    in_phrases = matcher.occurrences_in(
        docs.select(F.explode(phrases(text_col)).alias("clean"))
    )
    in_records = matcher.occurrences_in(docs.select(clean(text_col).alias("clean")))
    with_counts = _with_count(
        _with_count(matcher.lexicon.table, in_phrases, "intact"),
        in_records,
        "in_records",
    )
    return with_counts.selectExpr(
        "word",
        "freq",
        "intact",
        "in_records - intact AS across_deleted",
        "freq - in_records AS across_rows",
    )


def seller_spread(passages: DataFrame, matcher: Matcher) -> DataFrame:
    """Summarize each word's distribution over ``ad_id`` and ``seller_id``, including the seller that uses it most."""
    # After the union, the per-advert count rows have a null seller_id.
    by_ad = _count_uses_by(passages, "ad_id", matcher).withColumn("per_ad", F.lit(True))
    counts = by_ad.unionByName(
        _count_uses_by(passages, "seller_id", matcher), allowMissingColumns=True
    )
    seller_rank = F.when(
        F.col("seller_id").isNotNull(),
        F.struct((-F.col("uses")).alias("rarity"), "seller_id"),
    )
    summary = counts.groupBy("word").agg(
        F.sum(F.when(F.col("per_ad"), F.col("uses"))).alias("freq"),
        F.count("ad_id").alias("ads"),
        F.count("seller_id").alias("sellers"),
        F.min(seller_rank).alias("top"),
    )
    top_seller_cols = {
        "top_seller_id": F.col("top.seller_id"),
        "top_share": -F.col("top.rarity") / F.col("freq"),
    }
    return summary.withColumns(top_seller_cols).drop("top")


def nested_words(passages: DataFrame, matcher: Matcher) -> DataFrame:
    """Report how each word is nested in longer words.

    Adds ``containers`` (the number of longer words that contain it), ``top_container`` (the most
    frequent of them) and ``free_freq`` (its number of occurrences outside them).
    """
    occurrences = matcher.occurrences(passages).select(
        "shard_id", "word", "start", (F.col("start") + F.col("size")).alias("end")
    )
    # Replicate each occurrence to every page it overlaps, but count it only on the page where it starts.
    start_page = F.shiftright("start", PAGE_BITS)
    paged = occurrences.withColumn(
        "page",
        F.explode(F.sequence(start_page, F.shiftright(F.col("end") - 1, PAGE_BITS))),
    )
    preceding_window = (
        Window.partitionBy("shard_id", "page")
        .orderBy("start", F.desc("end"))
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    with_max_end = paged.withColumn(
        "reached", F.zeroifnull(F.max("end").over(preceding_window))
    )
    standalone = with_max_end.filter(
        (F.col("page") == start_page) & (F.col("end") > F.col("reached"))
    )

    containers = (
        find_containing_words(matcher.lexicon)
        .groupBy("word")
        .agg(
            F.count("*").alias("containers"),
            most_frequent_value("container", "container_freq").alias("top_container"),
        )
    )
    with_containers = matcher.lexicon.table.join(containers, "word", "left").fillna(
        {"containers": 0}
    )
    return _with_count(with_containers, standalone, "free_freq")


def particle_edge_words(words: DataFrame, dictionary: DataFrame) -> DataFrame:
    """Return the words that start or end with a particle, a single character of word class ``stop``.

    Adds ``core`` (the word without leading and trailing particles), ``core_freq`` (if the core is
    also in the lexicon) and ``listed`` (whether the whole word is in the dictionary).
    """
    lexicon = Lookup.of(words.select("word", "freq"))
    stop_chars = dictionary.filter(
        (F.col("word_class") == "stop") & (F.length("word") == 1)
    )
    particles = Lookup.of(
        stop_chars.select(
            F.col("word").alias("character"), F.lit(True).alias("particle")
        ).distinct()
    )

    characters = lexicon.table.select(
        "*", F.posexplode(F.split("word", "")).alias("place", "character")
    )
    content_pos = F.when(F.col("particle").isNull(), F.col("place"))
    core = F.substring(
        "word", F.min(content_pos) + 1, F.max(content_pos) - F.min(content_pos) + 1
    )
    with_core = (
        particles.join(characters, ["character"], "left")
        .groupBy("word", "freq")
        .agg(F.ifnull(core, F.lit("")).alias("core"))
    )
    edge_words = lexicon.renamed(word="core", freq="core_freq").join(
        with_core.filter("core != word"), ["core"], "left"
    )
    return with_dictionary_flag(edge_words, dictionary).select(
        "word", "freq", "core", "core_freq", "listed"
    )


def word_concordance(
    passages: DataFrame, id_col: str, matcher: Matcher, examples: int, context: int
) -> DataFrame:
    """Return the first ``examples`` occurrences of each word, with ``context`` characters on either side.

    Args:
        passages: Passages of a single concatenated text, with margins of ``max_len + context``.
    """
    # Prune before sorting: hash each word's occurrences into buckets and take the minimum start per bucket.
    # With N examples, the Nth smallest minimum is an upper bound, so later occurrences can be dropped.
    num_buckets = 2 * max(examples, 1)
    bucketed = matcher.occurrences(passages).withColumn(
        "class", F.pmod(F.xxhash64("start"), F.lit(num_buckets))
    )
    min_starts = F.array(
        *(
            F.min(F.when(F.col("class") == bucket, F.col("start")))
            for bucket in range(num_buckets)
        )
    )
    upper_bound = F.get(F.array_sort(min_starts), examples - 1).alias("latest")
    bounds = Lookup.of(
        bucketed.coalesce(cores(bucketed)).groupBy("word").agg(upper_bound)
    )
    occurrences = matcher.occurrences(passages, context).select(
        "word", "start", id_col, "offset", "before", "after"
    )
    occurrences = bounds.join(occurrences, ["word"]).filter(
        "latest IS NULL OR start <= latest"
    )
    return top_per_group(
        occurrences, ["word"], ["start"], examples, name="example_no"
    ).select(
        "word",
        "example_no",
        id_col,
        (F.col("offset") + 1).cast("long").alias("pos"),
        to_text("before").alias("left_text"),
        to_text("after").alias("right_text"),
    )


def _count_uses_by(passages: DataFrame, key_col: str, matcher: Matcher) -> DataFrame:
    """Count the ``uses`` of each ``word`` per value of ``key_col``.

    A key's text is much smaller than its counts, so the text is repartitioned by key before counting.
    The few skewed keys are counted in their existing partitions, and their partial counts are shuffled instead.
    """

    def count_uses(df: DataFrame) -> DataFrame:
        return (
            matcher.occurrences(df)
            .groupBy("word", key_col)
            .agg(F.count("*").alias("uses"))
        )

    passages = passages.select(key_col, "size", "units")
    sizes = passages.groupBy(key_col).agg(F.sum("size").alias("_size"))
    skewed_keys = Lookup.of(sizes.filter(F.col("_size") > MAX_GATHERED_CHARACTERS))
    keyed = passages.filter(F.isnotnull(key_col))
    repartitioned = repartition_for_row_count(
        skewed_keys.join(keyed, [key_col], "anti"),
        total(passages, "size") // 4,
        key_col,
    )
    return count_uses(repartitioned).union(
        count_uses(
            skewed_keys.join(keyed, [key_col], "semi").union(
                passages.filter(F.isnull(key_col))
            )
        )
    )


def _with_count(words: DataFrame, occurrences: DataFrame, name: str) -> DataFrame:
    counts = occurrences.groupBy("word").agg(F.count("*").alias(name))
    return words.join(counts, "word", "left").fillna({name: 0})
