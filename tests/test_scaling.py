"""Check that the code paths for large inputs give the same results with little shuffling. All texts are synthetic."""

import math
import random
import re
from collections import Counter
from datetime import timedelta

import numpy as np
import pyarrow as pa
import pytest

from lexmine.functions.alphabet import Alphabet
from lexmine.functions.batches import CHARACTERS_PER_BATCH, get_text_slices
from lexmine.functions.windows import WindowBatch, chunk_passages
from lexmine.learning import vectors
from lexmine.learning.categories import CategoryModel
from lexmine.learning.segmenter import Segmenter
from lexmine.learning.topics import assign_word_topics
from lexmine.maintenance.live_counts import IncrementalNgramCounts
from lexmine.operators import (
    curation,
    diagnostics,
    ngrams,
    refinement,
    scores,
    segmentation,
    sketches,
    usage,
)
from lexmine.operators.corpus import locate
from lexmine.operators.joins import BROADCAST_SETTING
from lexmine.operators.passages import (
    PAGE,
    build_record_passages,
    build_single_shard_passages,
    build_passages,
)
from lexmine.plans import models
from lexmine.settings import Settings
from lexmine.sources.tables import SCHEMAS
from tests import frames, made_up, model
from tests.compare import assert_rows, collect_rows

SETTINGS = Settings(5, 4, 20, 1.0)
TEXTS = [model.clean(text) for text in made_up.texts(120)]
WORDS = model.words(TEXTS, SETTINGS)


def filter_plans_by_shuffle_key(plans, column):
    return [
        plan
        for plan in plans
        if re.search(rf"hashpartitioning\([^)]*\b{column}#", plan)
    ]


def adverts(spark, texts, day=0):
    timestamp = made_up.MONDAY + timedelta(days=day)
    rows = [
        (n, n, None, None, timestamp, timestamp, text) for n, text in enumerate(texts)
    ]
    return frames.create_df(spark, SCHEMAS["adverts"], rows)


@pytest.fixture
def limit_broadcast(spark):
    yield lambda limit: spark.conf.set(BROADCAST_SETTING, str(limit))
    spark.conf.unset(BROADCAST_SETTING)


def test_incremental_counts_apply_changes_without_shuffling_by_gram(
    spark, tmp_path, no_broadcast, many_partitions, plans
):
    incremental = IncrementalNgramCounts(spark, str(tmp_path), SETTINGS)
    incremental.start_from(adverts(spark, TEXTS))
    edited = [text[::-1] for text in TEXTS[:40]]
    changes = [(n, n, "upsert", made_up.MONDAY, text) for n, text in enumerate(edited)]
    old = model.counts(TEXTS, 5)
    new = model.counts([*edited, *TEXTS[40:]], 5)
    expected = [
        (gram, old[gram], new[gram])
        for gram, max_freq in (old | new).items()
        if max_freq >= 4 and old[gram] != new[gram]
    ]
    assert_rows(
        incremental.apply(frames.create_df(spark, SCHEMAS["advert_changes"], changes)),
        expected,
    )
    assert not filter_plans_by_shuffle_key(plans, "gram")
    assert_rows(incremental.counts(), new.items())


def test_segmenter_over_broadcast_limit_does_not_shuffle_gaps(
    spark, limit_broadcast, plans
):
    gold_rows = [
        (n, model.longest_match(text, WORDS)) for n, text in enumerate(TEXTS[:80])
    ]
    sentences = segmentation.clean_gold_sentences(
        frames.create_df(spark, "doc_id long, pieces array<string>", gold_rows)
    )
    records = frames.records(spark, TEXTS)
    expected = collect_rows(
        Segmenter.fit(sentences, "doc_id", records).segment(records, "doc_id")
    )
    limit_broadcast(10_000)
    assert_rows(
        Segmenter.fit(sentences, "doc_id", records).segment(records, "doc_id"), expected
    )
    assert not filter_plans_by_shuffle_key(
        plans, "pair_across"
    ) and not filter_plans_by_shuffle_key(plans, "offset")


def test_small_topic_model_is_not_joined_to_occurrences(spark, limit_broadcast, plans):
    occurrences = spark.range(3000).selectExpr(
        "id DIV 10 AS doc", "CAST(pmod(xxhash64(id), 90) AS STRING) AS word"
    )
    broadcast_result = {
        row.word: (row.topic, row.weight)
        for row in assign_word_topics(occurrences, "doc", 3, 2).collect()
    }
    assert not [plan for plan in plans if "logs" in plan and "Join" in plan]
    limit_broadcast(-1)
    join_result = assign_word_topics(occurrences, "doc", 3, 2).collect()
    assert broadcast_result == {
        row.word: (row.topic, pytest.approx(row.weight)) for row in join_result
    }


def test_cohesion_of_many_ngrams_does_not_shuffle_by_part(
    spark, monkeypatch, limit_broadcast, plans
):
    monkeypatch.setattr("lexmine.operators.scores._CHARACTERS_PER_GROUP", 1000)
    records = frames.create_df(
        spark,
        "shard_id long, clean string",
        [(n % 2, text) for n, text in enumerate(TEXTS)],
    )
    frequent = ngrams.frequent_ngrams(build_record_passages(records, 5), SETTINGS)
    subsets = [None, frequent.filter("left_entropy > 1")]
    expected = [
        collect_rows(scores.add_cohesion_scores(frequent, subset)) for subset in subsets
    ]
    limit_broadcast(-1)
    for subset, rows in zip(subsets, expected):
        assert_rows(scores.add_cohesion_scores(frequent, subset), rows)
    assert all(expected) and not filter_plans_by_shuffle_key(plans, "part")


def test_word_classifier_does_not_shuffle_by_part(spark, odd_dir, no_broadcast, plans):
    assert (
        models.learn_word_classifier(spark, odd_dir)
        .filter("probability BETWEEN 0 AND 1")
        .count()
        > 0
    )
    assert not filter_plans_by_shuffle_key(plans, "part")


def test_gate_funnel_does_not_shuffle_by_part(spark, no_broadcast, plans):
    funnel = diagnostics.gate_funnel(
        build_single_shard_passages(frames.records(spark, TEXTS), 5), SETTINGS
    ).collect()
    assert sum(row.accepted for row in funnel) == len(WORDS)
    assert sum(row.seen for row in funnel) == sum(
        len(gram) > 1 for gram in model.counts(TEXTS, 5)
    )
    assert not filter_plans_by_shuffle_key(plans, "part")


def test_score_quantiles_do_not_shuffle_by_part(spark, no_broadcast, plans):
    quantiles = sketches.estimate_score_quantiles(
        ngrams.frequent_ngrams(
            build_single_shard_passages(frames.records(spark, TEXTS), 5), SETTINGS
        )
    )
    expected = Counter(
        len(gram) for gram in model.frequent(TEXTS, SETTINGS) if len(gram) > 1
    )
    assert {row.gram_len: row.strings for row in quantiles.collect()} == expected
    assert not filter_plans_by_shuffle_key(plans, "part")


def test_chunking_keeps_small_shards_whole_across_input_batches():
    passages = pa.record_batch(
        {"shard_id": [1, 1, 1, 2, 3, 3, 4], "size": [5, 5, 5, 1, 5, 5, 5]}
    )
    chunks = chunk_passages(
        [passages[:2], passages[2:3], passages[3:]], 8, whole_shards=True
    )
    assert [chunk["shard_id"].to_pylist() for chunk in chunks] == [
        [1, 1, 1],
        [2, 3, 3],
        [4],
    ]


def test_long_windows_are_shuffled_only_for_frequent_prefixes(spark, many_partitions):
    rng = random.Random(0)
    noise = [
        "".join(chr(0x6000 + rng.randrange(3000)) for _ in range(60))
        for _ in range(400)
    ]
    texts = [*noise, *(text[:5] + noise[0][:40] for text in noise[:12])]
    passages = build_single_shard_passages(frames.records(spark, texts), 32)
    shuffle_bytes = [frames.get_shuffle_write_bytes(spark)]
    for max_len in (8, 32):
        frequent = ngrams.frequent_ngrams(passages, Settings(max_len))
        shuffle_bytes.append(frames.get_shuffle_write_bytes(spark))
    expected = [
        (0, gram, *statistics)
        for gram, statistics in model.frequent(texts, Settings(32)).items()
    ]
    assert_rows(frequent.filter("gram != ''"), expected)
    assert shuffle_bytes[2] - shuffle_bytes[1] < 1.5 * (
        shuffle_bytes[1] - shuffle_bytes[0]
    )


def test_duplicate_windows_are_aggregated_before_shuffle(spark):
    passages = build_single_shard_passages(
        frames.records(spark, ["解放高栏货车急售"] * 50_000), 5
    )
    bytes_before = frames.get_shuffle_write_bytes(spark)
    assert_rows(
        ngrams.frequent_ngrams(passages, SETTINGS)
        .filter("gram = '货车'")
        .select("freq"),
        [(50_000,)],
    )
    assert frames.get_shuffle_write_bytes(spark) - bytes_before < 200_000


def test_word_index_does_not_shuffle_by_doc_id(spark, plans):
    matcher = frames.matcher(spark, {"aa": 3, "ba": 1})
    index = usage.build_word_index(
        frames.records(spark, ["", "aaabaa", "x"]), "doc_id", matcher
    )
    assert_rows(index, [("aa", 1, 3, [1, 2, 5]), ("ba", 1, 1, [4])])
    assert not filter_plans_by_shuffle_key(plans, "doc_id")


def test_concordance_ranks_only_early_occurrences(spark, monkeypatch):
    input_counts = []
    original_top_per_group = curation.top_per_group

    def spy_top_per_group(df, *args, **kwargs):
        input_counts.append(df.count())
        return original_top_per_group(df, *args, **kwargs)

    monkeypatch.setattr(curation, "top_per_group", spy_top_per_group)
    passages = frames.make_document_passages(
        frames.docs(spark, ["ab" * 3000, "cd"]), margin=10
    )
    result = curation.word_concordance(
        passages, "doc_id", frames.matcher(spark, {"ab": 3000, "cd": 1}), 3, 2
    )
    assert_rows(
        result.select("word", "example_no", "pos"),
        [("ab", 1, 1), ("ab", 2, 3), ("ab", 3, 5), ("cd", 1, 1)],
    )
    assert input_counts[0] < 50


def test_refinement_avoids_collect_list_for_small_lexicon(spark, plans):
    records = frames.records(spark, ["xabc", "bc", "ab", "ab", *["yz"] * 50])
    matcher = frames.matcher(spark, {"xa": 1, "bc": 2, "ab": 3, "yz": 50})
    refined = refinement.refine_lexicon(records, "doc_id", matcher, 2)
    assert_rows(
        refined,
        [("xa", 1, 1, 1), ("bc", 2, 1, 2), ("ab", 3, 3, None), ("yz", 50, 50, None)],
    )
    assert not [plan for plan in plans if "collect_list" in plan]


def test_category_model_fit_does_not_shuffle_by_doc_id(spark, plans):
    rows = [(0, "x", "ababab"), (1, "y", "cd"), (2, "y", ""), (3, None, "zab")]
    records = frames.create_df(
        spark, "doc_id long, category string, clean string", rows
    )
    category_model = CategoryModel.fit(
        records, "doc_id", frames.matcher(spark, {"ab": 4, "cd": 1})
    )
    assert not filter_plans_by_shuffle_key(plans, "doc_id")
    assert_rows(
        category_model.predict(records, "doc_id").drop("category"),
        [(0, "x"), (1, "y"), (2, "y"), (3, "x")],
    )


def test_word_probabilities_are_fitted_in_bounded_slices(spark, limit_broadcast, plans):
    texts = pa.array(["a" * 999] * 1000)
    sizes = [len(texts[row_slice]) for row_slice in get_text_slices(texts)]
    assert sum(sizes) == 1000 and max(sizes) <= CHARACTERS_PER_BATCH // 1000 + 1

    def fit_probabilities():
        return refinement.fit_word_probabilities(
            frames.records(spark, TEXTS), "doc_id", frames.matcher(spark, WORDS), 2
        )

    broadcast_result = collect_rows(fit_probabilities())
    assert not [plan for plan in plans if "collect_list" in plan]
    limit_broadcast(-1)
    assert_rows(fit_probabilities(), broadcast_result)


def test_vector_sum_shuffle_size_does_not_scale_with_partition_count(spark):
    def measure_shuffle_bytes(num_partitions):
        df = spark.range(0, 500 * num_partitions, 1, num_partitions)
        df = df.selectExpr(
            "id % 500 AS key", "rand(0) AS weight", "array_repeat(1D, 4) AS vector"
        )
        bytes_before = frames.get_shuffle_write_bytes(spark)
        assert len(vectors._sum_weighted_vectors(df, "key", 4).collect()) == 500
        return frames.get_shuffle_write_bytes(spark) - bytes_before

    cores = spark.sparkContext.defaultParallelism
    assert measure_shuffle_bytes(8 * cores) < 2 * measure_shuffle_bytes(cores)


def test_heavy_hitters_are_exact_without_exploding_occurrences(spark, plans):
    counts = model.counts(TEXTS, 4)
    totals = {
        size: sum(freq for gram, freq in counts.items() if len(gram) == size)
        for size in (2, 3, 4)
    }
    ngram_rows = [
        (gram, totals[len(gram)], freq)
        for gram, freq in counts.items()
        if len(gram) > 1
    ]
    heavy_hitters = [
        (gram, total, freq) for gram, total, freq in ngram_rows if freq * 500 >= total
    ]
    assert_rows(
        sketches.find_heavy_hitter_ngrams(frames.records(spark, TEXTS), 4, one_in=500),
        heavy_hitters,
    )
    assert_rows(
        sketches.find_heavy_hitter_ngrams(frames.records(spark, ["", "a"]), 4), []
    )
    assert heavy_hitters and not [plan for plan in plans if "posexplode" in plan]


def test_cooccurrence_does_not_shuffle_rare_pairs_as_rows(
    spark, limit_broadcast, plans
):
    sequences = segmentation.build_word_sequences(
        frames.records(spark, TEXTS), "doc_id", frames.matcher(spark, WORDS)
    )
    broadcast_result = collect_rows(
        usage.compute_word_cooccurrence(sequences, min_meetings=3)
    )
    assert broadcast_result and not filter_plans_by_shuffle_key(plans, "word_a")
    limit_broadcast(-1)
    assert_rows(
        usage.compute_word_cooccurrence(sequences, min_meetings=3), broadcast_result
    )


def test_seller_spread_handles_large_small_and_null_sellers(spark, monkeypatch, plans):
    monkeypatch.setattr(curation, "MAX_GATHERED_CHARACTERS", 5)
    rows = [
        (0, 1, 7, "ababab"),
        (1, 2, 8, "ab"),
        (2, 2, None, "ab"),
        (3, None, 8, "ab"),
    ]
    passages = frames.make_document_passages(
        frames.create_df(
            spark, "doc_id long, ad_id long, seller_id long, text string", rows
        )
    )
    assert_rows(
        curation.seller_spread(passages, frames.matcher(spark, {"ab": 6})),
        [("ab", 6, 2, 2, 7, 0.5)],
    )
    assert not [plan for plan in plans if "Expand" in plan]


def test_keyword_extraction_shuffles_by_doc_id_once(spark, plans):
    sequences = frames.create_df(
        spark,
        "doc_id long, words array<string>",
        [(0, ["ab", "cd", "ab"]), (1, ["cd"])],
    )
    keywords = usage.extract_record_keywords(sequences, "doc_id", k=1)
    assert_rows(keywords, [(0, "ab", 1, 2, 2 * math.log(2)), (1, "cd", 1, 1, 0.0)])
    assert plans[-1].count("Exchange hashpartitioning(doc_id") == 1


@pytest.mark.parametrize(("sampled", "most_bytes"), [(20_000, 7), (0, 20)])
def test_short_window_blocks_are_compact_and_lossless(sampled, most_bytes):
    rng = random.Random(0)
    words = [
        "".join(chr(0x4E00 + rng.randrange(20_000)) for _ in range(3))
        for _ in range(300)
    ]
    units = (
        "\0" * 8 + "".join(rng.choices(words, k=20_000)) + "\uffff" + "\0" * 8
    ).encode("utf-16-be")
    batch = WindowBatch.of_passages(
        pa.table({"shard_id": [4], "size": [60_001], "units": [units]}), 8
    )
    alphabet = Alphabet.of(batch.units[:sampled, :-1])
    windows = batch.merged()
    blocks = pa.Table.from_batches(
        windows.blocks(windows.units.view("S20")[500::500, 0], alphabet)
    )
    restored = WindowBatch.of_blocks(blocks, 8, alphabet)
    assert all(
        np.array_equal(vars(restored)[name], values)
        for name, values in vars(windows).items()
    )
    assert blocks["packed"].nbytes < most_bytes * 60_000


@pytest.mark.parametrize(
    ("margin", "in_order"), [(8, True), (8, False), (PAGE + 5, True)]
)
def test_build_passages_shuffles_only_pages_with_non_colocated_records(
    spark, margin, in_order
):
    rng = random.Random(0)
    text = "".join(chr(0x4E00 + rng.randrange(20_000)) for _ in range(600_000))
    offsets = sorted(
        {0, len(text), *rng.sample(range(len(text) if in_order else 300_000), 3000)}
    )
    rows = [
        (3, start, start, text[start:end]) for start, end in zip(offsets, offsets[1:])
    ]
    padded = "\0" * margin + text + "\0" * margin
    expected = []
    for start, end in zip(offsets, offsets[1:]):
        bounds = [start, *range((start // PAGE + 1) * PAGE, end, PAGE), end]
        for lower, upper in zip(bounds, bounds[1:]):
            units = padded[lower : upper + 2 * margin].encode("utf-16-be")
            expected.append((3, start, lower, lower - start, upper - lower, units))
    rdd = spark.sparkContext.parallelize(
        rows if in_order else rng.sample(rows, len(rows)), 2
    )
    located = rdd.toDF("shard_id long, doc_id long, start long, clean string")
    bytes_before = frames.get_shuffle_write_bytes(spark)
    assert (
        sorted(map(tuple, build_passages(located, margin, ["doc_id"]).collect()))
        == expected
    )
    assert (
        frames.get_shuffle_write_bytes(spark) - bytes_before < len(text) / 2
    ) == in_order


def test_larger_files_are_sorted_in_more_partitions(spark, tmp_path, monkeypatch):
    monkeypatch.setattr("lexmine.operators.partitioning.FILE_BYTES_PER_TASK", 10_000)
    path = str(tmp_path / "docs")
    spark.range(5000).selectExpr("id", "md5(CAST(id AS STRING)) AS text").write.parquet(
        path
    )
    located = locate(spark.read.parquet(path), "text", ["id"])
    assert located.rdd.getNumPartitions() > int(
        spark.conf.get("spark.sql.shuffle.partitions")
    )
    assert_rows(located.select("id", "start"), [(n, 32 * n) for n in range(5000)])


def test_profiles_are_not_shuffled_when_candidates_exceed_broadcast_limit(
    spark, limit_broadcast, plans
):
    profiled = ngrams.profiled_ngrams(
        build_single_shard_passages(frames.records(spark, TEXTS), 5), SETTINGS
    )
    candidates = scores.filter_cohesive_candidates(
        scores.add_cohesion_scores(profiled.drop("profile")), SETTINGS.min_cohesion
    )
    expected = collect_rows(
        scores.count_neighbors(profiled, candidates.select("shard_id", "gram"))
    )
    limit_broadcast(16 * candidates.count())
    counts = scores.count_neighbors(profiled, candidates)
    plans.clear()
    assert_rows(counts, expected)
    assert (
        expected
        and plans
        and not [plan for plan in plans if "Exchange hashpartitioning" in plan]
    )


def test_scoring_ngram_subset_sorts_only_its_substrings(spark, monkeypatch):
    monkeypatch.setattr("lexmine.operators.scores.MAX_JOINED_STRINGS", 0)
    text = "".join(map(chr, range(0x4E00, 0x4E00 + 10_000)))
    frequent = ngrams.frequent_ngrams(
        build_single_shard_passages(frames.records(spark, [text] * 4), 5), SETTINGS
    )
    bytes_before = frames.get_shuffle_write_bytes(spark)
    scored = scores.add_cohesion_scores(
        frequent, frequent.filter(frequent.gram == text[7:11])
    )
    assert_rows(scored.select("gram", "cohesion"), [(text[7:11], 10_000.0)])
    assert frames.get_shuffle_write_bytes(spark) - bytes_before < 50_000
