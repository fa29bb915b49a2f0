import base64
import hashlib
from pathlib import Path

import numpy as np
import pytest
import tiktoken
from hypothesis import given, settings
from hypothesis import strategies as st

from lexmine.llm.bpe import ByteBpe
from lexmine.llm.bpe_monoid import SPLIT_PATTERN, TokenMonoid
from lexmine.llm.queries import BYTE_VOCABULARY, bpe_round_trip, get_vocabulary_path
from tests.compare import assert_rows
from tests.frames import create_df
from tests.llm.made_up import make_edge_case_rows, read_sample_table, texts

SNIPPETS = [
    *"'  \n\t 　\x85\x1c\x00relvst!.-=19²é汉🙂́\U000e0080",
    "'re",
    "'ll",
    "the",
    " ing",
    "ab",
]
TRICKY_TEXTS = st.lists(
    st.builds(str.__mul__, st.sampled_from(SNIPPETS), st.sampled_from([1, 1, 2, 7, 40]))
)


@pytest.fixture(scope="module")
def rank_file():
    return Path(get_vocabulary_path(BYTE_VOCABULARY)).read_bytes()


@pytest.fixture(scope="module")
def library(rank_file):
    ranks = {
        base64.b64decode(token): int(rank)
        for token, rank in map(bytes.split, rank_file.splitlines())
    }
    return tiktoken.Encoding(
        "whole", pat_str=SPLIT_PATTERN, mergeable_ranks=ranks, special_tokens={}
    )


@pytest.fixture(scope="module")
def monoids(rank_file):
    return [TokenMonoid(rank_file, leaf_size) for leaf_size in (1, 13)]


def packed(encoding, text):
    return np.array(encoding.encode_ordinary(text or ""), "<u4").tobytes()


@settings(max_examples=1000, deadline=None)
@given(TRICKY_TEXTS.map("".join), st.integers(0, 200))
def test_token_ids_match_tiktoken_for_any_split(library, monoids, text, split_index):
    expected = library.encode_ordinary(text)
    assert (
        monoids[0].join(
            library.encode_ordinary(text[:split_index]),
            library.encode_ordinary(text[split_index:]),
        )
        == expected
    )
    for monoid in monoids:
        assert monoid.encode(text) == expected
        assert monoid.decode(np.array(expected, "<u4")) == text.encode()


@pytest.mark.parametrize("unit", [" ", "a", "汉字", "12"])
def test_very_long_regex_match_round_trips(rank_file, unit):
    monoid = TokenMonoid(rank_file, 2048)
    text = unit * 1_100_000
    assert monoid.decode(np.array(monoid.encode(text), "<u4")) == text.encode()


@pytest.mark.parametrize("block_size", [1 << 20, 300])
def test_edge_case_rows_round_trip_across_block_sizes(spark, library, block_size):
    codec = ByteBpe(
        spark, get_vocabulary_path(BYTE_VOCABULARY), leaf_size=64, block_size=block_size
    )
    rows = [*make_edge_case_rows(), (1, "<|endoftext|>"), (2, "汉" * 200)]
    expected = [
        (doc_id, packed(library, text), (text or "").encode()) for doc_id, text in rows
    ]
    assert_rows(codec.decode(codec.encode(texts(spark, rows))), expected)
    assert_rows(codec.round_trip(texts(spark, rows)), expected)


def test_handles_empty_input_and_invalid_token_ids(spark):
    codec = ByteBpe(spark, get_vocabulary_path(BYTE_VOCABULARY))
    assert codec.decode(codec.encode(texts(spark, []))).isEmpty()
    invalid_df = create_df(
        spark, "doc_id long, ids binary", [(1, None), (2, b"\xff\xff\xff\x00")]
    )
    assert_rows(codec.decode(invalid_df).select("decoded"), [(b"",), (b"",)])


def test_round_trip_job_digests_match_tiktoken(spark, small_dir, library):
    def build_expected_row(doc):
        ids = packed(library, doc["text"])
        text = (doc["text"] or "").encode()
        return (
            doc["doc_id"],
            len(ids) // 4,
            hashlib.sha256(ids).hexdigest(),
            hashlib.sha256(text).hexdigest(),
        )

    assert_rows(
        bpe_round_trip(spark, small_dir),
        map(build_expected_row, read_sample_table(small_dir, "documents")),
    )
