import pytest

from lexmine.functions.units import to_text
from lexmine.operators.corpus import assign_shards, locate, locate_in_shards
from lexmine.operators.passages import (
    PAGE,
    context_windows,
    build_record_passages,
    merge_wrapped_lines,
    build_passages,
    stitch_records,
)
from tests import frames, made_up, model
from tests.compare import assert_rows

# Covers records ending at, just before and just after a page boundary, and overlaps spanning many short records.
RECORD_SIZES = [PAGE - 1, 0, 1, 1, 1, 0, 1, PAGE - 3, 3 * PAGE + 1, *[1] * 12, 2]


@pytest.fixture
def lines():
    chars = iter(model.clean("".join(filter(None, made_up.texts(200)))))
    return ["".join(next(chars) for _ in range(size)) for size in RECORD_SIZES]


@pytest.mark.parametrize("shard_bytes", [1, 700, 10**12])
def test_assigns_contiguous_shards_by_raw_byte_size(
    spark, many_partitions, shard_bytes
):
    texts = made_up.texts(40)
    expected = model.assign_shard_ids(
        [len((text or "").encode()) + 1 for text in texts], shard_bytes
    )
    for shard_fn in (assign_shards, locate_in_shards):
        sharded_df = shard_fn(
            frames.docs(spark, texts), "text", ["doc_id"], shard_bytes
        )
        assert_rows(sharded_df.select("doc_id", "shard_id"), enumerate(expected))


def test_context_windows_match_concatenated_text(spark, many_partitions, lines):
    passages_df = build_passages(
        locate(frames.docs(spark, lines), "text", ["doc_id"]), 8
    )
    text = "".join(lines)
    expected = [(i + 1, text[:i][-1:], text[i : i + 9]) for i in range(len(text))]
    assert_rows(
        context_windows(passages_df, 8).select("pos", "left_ch", "ctx"), expected
    )
    assert max(row.size for row in passages_df.collect()) == PAGE


def test_stitch_records_stops_at_shard_boundaries(spark, lines):
    rows = [(shard_id, n, line) for shard_id in (4, 5) for n, line in enumerate(lines)]
    located_df = locate(
        frames.create_df(spark, "shard_id long, n long, text string", rows),
        "text",
        ["n"],
    )
    expected = [
        (shard_id, n, line, "".join(lines[:n])[-1:], "".join(lines[n + 1 :])[:8])
        for shard_id, n, line in rows
        if line
    ]
    assert_rows(stitch_records(located_df, "n", 8), expected)


def test_record_passages_do_not_cross_record_boundaries(spark, lines):
    passages_df = build_record_passages(frames.records(spark, lines), 3).select(
        "doc_id", "offset", to_text("units")
    )
    expected = [
        (
            doc_id,
            offset,
            line[max(offset - 3, 0) : offset + PAGE + 3],
        )
        for doc_id, line in enumerate(lines)
        for offset in range(0, len(line), PAGE)
    ]
    assert_rows(passages_df, expected)


def test_merge_wrapped_lines_preserves_all_text(spark):
    lines = ["甲乙" * (PAGE // 4), None, "丙丁" * (PAGE // 4), "戊", "己"]
    pages_df = merge_wrapped_lines(
        locate(frames.docs(spark, lines), "text", ["doc_id"])
    )
    assert_rows(pages_df.select("clean"), [(lines[0] + lines[2],), ("戊己",)])
