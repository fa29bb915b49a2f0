import itertools
import pickle
import shutil
import zlib
from collections import Counter

import numpy as np
import pyarrow as pa
import pytest
from tokenizers import Tokenizer

from lexmine.llm.queries import WORD_VOCABULARY, token_file_index, get_vocabulary_path
from lexmine.llm.token_files import (
    TokenFile,
    TokenSequences,
    read_token_files,
    write_token_files,
)
from tests.compare import assert_rows
from tests.llm.made_up import (
    make_edge_case_rows,
    generate_text,
    read_sample_table,
    texts,
)


def encoder(vocabulary_name):
    tokenizer = Tokenizer.from_file(get_vocabulary_path(vocabulary_name))
    return lambda text: np.array(
        [*tokenizer.encode(text or "", add_special_tokens=False).ids, 1], "<u4"
    )


@pytest.mark.parametrize(
    ("name", "by_word"), [(WORD_VOCABULARY, True), ("byte_bpe_50k.json", False)]
)
def test_edge_cases_round_trip_in_doc_id_order(
    spark, tmp_path, many_partitions, name, by_word
):
    # The first text contains the end-of-document ID as a regular token.
    rows = [
        (3, '"# "$ a"%'),
        (2, "ΟΔΟΣ ΟΔΟΣ e ́é İ 's x<|endoftext|>y"),
        *make_edge_case_rows(),
    ]
    path = str(tmp_path / "a folder")
    encode = encoder(name)
    write_token_files(
        texts(spark, rows),
        path,
        get_vocabulary_path(name),
        1,
        sequence_length=7,
        by_word=by_word,
    )
    stored_rows = read_token_files(spark, path).orderBy("start").collect()

    assert Counter((row.doc_id, row.ids) for row in stored_rows) == Counter(
        (i, encode(t).tobytes()) for i, t in rows
    )
    assert [row.doc_id for row in stored_rows] == sorted(
        (i for i, _ in rows), key=lambda i: (i is None, i)
    )
    assert [row.start for row in stored_rows] == [
        0,
        *itertools.accumulate(len(row.ids) // 4 for row in stored_rows[:-1]),
    ]


def test_sequences_are_fixed_length_and_zero_copy(spark, tmp_path):
    text = generate_text(1, 3000)
    path = tmp_path / "tokens"
    expected = encoder(WORD_VOCABULARY)(text)
    (entry,) = write_token_files(
        texts(spark, [(1, text)]), str(path), get_vocabulary_path(WORD_VOCABULARY), 1, 9
    ).collect()
    assert (entry.tokens, entry.sequences) == (len(expected), -(-len(expected) // 9))

    with TokenFile(str(path / entry.file)) as file:
        baseline_bytes = pa.total_allocated_bytes()
        for index in (entry.sequences - 1, 0, 300):
            ids, mask = file.sequence(index)
            assert len(ids) == len(mask) == 9 and ids.dtype == np.uint16
            assert (
                not ids.flags.owndata and pa.total_allocated_bytes() <= baseline_bytes
            )
            assert (
                ids[mask.to_pylist()].tolist()
                == expected[9 * index : 9 * index + 9].tolist()
            )


def test_token_sequences_indexes_across_files(spark, tmp_path, many_partitions):
    rows = [(n, generate_text(n, 30)) for n in range(40)]
    path = str(tmp_path / "a folder")
    manifest = write_token_files(
        texts(spark, rows), path, get_vocabulary_path(WORD_VOCABULARY), 1, 16
    ).collect()
    sequences = pickle.loads(pickle.dumps(TokenSequences(path)))
    assert len(manifest) > 1 and len(sequences) == sum(
        entry.sequences for entry in manifest
    )

    expected = np.concatenate(
        list(map(encoder(WORD_VOCABULARY), (text for _, text in rows)))
    )
    assert (
        np.concatenate([ids[mask.to_pylist()] for ids, mask in sequences]).tolist()
        == expected.tolist()
    )
    last_ids, mask = sequences[-1]
    assert (
        not last_ids.flags.owndata
        and last_ids[mask.to_pylist()].tolist() == expected[-mask.true_count :].tolist()
    )


def test_files_roll_over_and_only_files_in_manifest_are_read(spark, tmp_path):
    rows = [(n, "word " * 30_000) for n in range(300)]
    path = tmp_path / "tokens"
    options = {"tokens_per_file": 1000, "by_word": True}
    manifest = write_token_files(
        texts(spark, rows),
        str(path),
        get_vocabulary_path(WORD_VOCABULARY),
        1,
        **options,
    ).collect()
    assert len({entry.file.split("-")[1] for entry in manifest}) < len(manifest)
    shutil.copy(path / manifest[0].file, path / "tokens-of-a-lost-attempt.arrow")
    assert_rows(
        read_token_files(spark, str(path)).drop("ids"),
        [(n, 30_001 * n) for n in range(300)],
    )


def test_handles_empty_input_and_rejects_overwrite(spark, tmp_path):
    args = (
        texts(spark, []),
        str(tmp_path / "tokens"),
        get_vocabulary_path(WORD_VOCABULARY),
        1,
    )
    assert (
        write_token_files(*args).isEmpty()
        and read_token_files(spark, args[1]).isEmpty()
    )
    assert not list(TokenSequences(args[1]))
    with pytest.raises(FileExistsError):
        write_token_files(*args)


def test_token_file_index_checksums_match_reference_tokenizer(spark, small_dir):
    encode = encoder(WORD_VOCABULARY)
    start = 0
    expected = []
    for doc in sorted(
        read_sample_table(small_dir, "documents"), key=lambda doc: doc["doc_id"]
    ):
        ids = encode(doc["text"])
        expected.append((doc["doc_id"], start, len(ids), zlib.crc32(ids)))
        start += len(ids)
    assert_rows(token_file_index(spark, small_dir), expected)
