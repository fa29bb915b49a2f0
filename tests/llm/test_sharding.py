import zlib
from collections import Counter
from dataclasses import replace

import pytest

from lexmine.llm.queries import shard_placement
from lexmine.llm.sharding import Shard, Topology, assign_slots, write_shards
from tests.compare import assert_rows, collect_rows
from tests.llm.made_up import make_edge_case_rows, read_sample_table, texts

NUM_KEYS = 60_000
REGULAR_TOPOLOGY = Topology.regular(2, 2, 4)


def count_shard_moves(spark, old_topology, new_topology):
    counts_df = (
        spark.range(NUM_KEYS)
        .groupBy(old_topology.shard_of("id"), new_topology.shard_of("id"))
        .count()
    )
    return {(old, new): count for old, new, count in counts_df.collect()}


def assert_shard_distribution(move_counts, topology):
    total_weight = sum(shard.weight for shard in topology.shards)
    for shard_id, shard in enumerate(topology.shards):
        key_count = sum(
            count for (_, new), count in move_counts.items() if new == shard_id
        )
        assert key_count == pytest.approx(
            NUM_KEYS * shard.weight / total_weight, rel=0.07
        )


def test_adding_shard_rebalances_keys_only_to_new_shard(spark):
    expanded_topology = REGULAR_TOPOLOGY.grown("region-1", "rack-0")
    move_counts = count_shard_moves(spark, REGULAR_TOPOLOGY, expanded_topology)
    assert set(move_counts) == {(old, new) for old in range(16) for new in (old, 16)}
    assert_shard_distribution(move_counts, expanded_topology)


def test_reweighting_within_rack_moves_keys_only_within_rack(spark):
    first, second, *others = REGULAR_TOPOLOGY.shards
    reweighted_topology = Topology(
        [replace(first, weight=2), replace(second, weight=0), *others]
    )
    move_counts = count_shard_moves(spark, REGULAR_TOPOLOGY, reweighted_topology)
    assert all(old == new or max(old, new) < 4 for old, new in move_counts)
    assert_shard_distribution(move_counts, reweighted_topology)


def test_increasing_weight_moves_no_keys_within_other_subtrees(spark):
    reweighted_topology = Topology(
        [replace(REGULAR_TOPOLOGY.shards[0], weight=5), *REGULAR_TOPOLOGY.shards[1:]]
    )
    move_counts = count_shard_moves(spark, REGULAR_TOPOLOGY, reweighted_topology)
    assert all(
        new < 8 and not (old >= 4 and new >= 4 and old < 8)
        for old, new in move_counts
        if old != new
    )
    assert_shard_distribution(move_counts, reweighted_topology)


def test_edge_cases_get_contiguous_slots_regardless_of_partitioning(
    spark, tmp_path, many_partitions
):
    rows = [
        *make_edge_case_rows(),
        *[(5, "hot")] * 100,
        *((n, "text") for n in range(200)),
    ]
    stored_df = write_shards(
        texts(spark, rows), str(tmp_path / "shards"), REGULAR_TOPOLOGY
    )
    stored_rows = stored_df.orderBy("shard", "slot").collect()
    assert Counter((row.doc_id, row.text) for row in stored_rows) == Counter(rows)
    for shard in range(16):
        shard_rows = [row for row in stored_rows if row.shard == shard]
        assert [row.slot for row in shard_rows] == list(range(len(shard_rows)))
        assert shard_rows == sorted(
            shard_rows, key=lambda row: (row.doc_id is None, row.doc_id)
        )
    assert_rows(
        assign_slots(texts(spark, rows[::-1]), REGULAR_TOPOLOGY).select(
            stored_df.columns
        ),
        collect_rows(stored_df),
    )


def test_empty_input_and_zero_total_weight(spark, tmp_path):
    assert write_shards(
        texts(spark, []), str(tmp_path / "shards"), REGULAR_TOPOLOGY
    ).isEmpty()
    with pytest.raises(ValueError):
        Topology([Shard("region", "rack", 0)])


def test_shard_placement_reports_every_document(spark, small_dir):
    placement_df = shard_placement(spark, small_dir)
    contents = [
        (doc["doc_id"], (doc["text"] or "").encode())
        for doc in read_sample_table(small_dir, "documents")
    ]
    assert_rows(
        placement_df.select("doc_id", "size", "text_crc32"),
        [(i, len(c) + 1, zlib.crc32(c)) for i, c in contents],
    )
    assert placement_df.filter(
        "grown_shard NOT IN (shard, 16) OR shard NOT BETWEEN 0 AND 15"
    ).isEmpty()
