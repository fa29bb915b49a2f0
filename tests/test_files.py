from collections import Counter

import pytest

from lexmine import Settings, cli, write_lexicon
from lexmine.operators.discovery import judge
from lexmine.plans.files import import_corpus
from lexmine.plans.saved_runs import merge_word_counts
from lexmine.sources.lexicon_files import parse_lexicon_lines, read_lexicon_lines
from tests import frames, made_up, model
from tests.compare import assert_rows

# Synthetic test data, including the invalid encodings.
FILE_CONTENTS = [
    b"",
    b"\xef\xbb\xbf",
    b"\xef\xbb\xbf\n",
    b"\xef\xbb\xbf\xef\xbb\xbftwo marks\n\xef\xbb\xbfa later one",
    b"mixed\r\nline\rends\n\n\r\r\n no end ",
    "nul\0 and separator\x0b\x85\n".encode(),
    "价格\n".encode("gbk")
    + b"\xed\xa0\x80\n\xc0\xaf\n\xf4\x90\x80\x80\nsound\n"
    + "价格".encode()[:-1],
    b"".join(b"line %d\r\n" % i for i in range(900)),
]
SETTINGS = Settings(5, 4, 20, 1.0, shard_bytes=9000)
FLAGS = [
    "--max-len=5",
    "--min-count=4",
    "--min-cohesion=20",
    "--min-freedom=1",
    "--shard-bytes=9000",
]


def write_input_files(input_dir, contents) -> str:
    input_dir.mkdir()
    for i, content in enumerate(contents):
        (input_dir / f"{i}.txt").write_bytes(content)
    return str(input_dir)


def read_output_lines(output_dir) -> list[str]:
    return "".join(
        file.read_text("utf-8") for file in sorted(output_dir.glob("part-*"))
    ).splitlines()


def format_ranked_lines(word_counts) -> list[str]:
    return [f"({freq},{word})" for word, freq, _ in model.rank_lexicon(word_counts)]


@pytest.fixture
def small_splits(spark):
    spark.conf.set("spark.sql.files.maxPartitionBytes", "1001")
    yield
    spark.conf.unset("spark.sql.files.maxPartitionBytes")


@pytest.fixture
def corpus(tmp_path):
    """Return an input directory and its lines. Uses 12 files so numeric and lexicographic order differ."""
    lines = [(text or "").encode() for text in made_up.texts(300)]
    # Inject a truncated multi-byte character.
    lines[20] = lines[20][:-1] + lines[21]
    lines_per_file = len(lines) // 12 + 1
    return (
        write_input_files(
            tmp_path / "in",
            [
                b"\n".join(lines[i : i + lines_per_file]) + b"\n"
                for i in range(0, len(lines), lines_per_file)
            ],
        ),
        lines,
    )


def test_import_numbers_lines_across_splits_and_quarantines_invalid_lines(
    spark, tmp_path, small_splits, many_partitions
):
    lines_df = import_corpus(
        spark, write_input_files(tmp_path / "in", FILE_CONTENTS), str(tmp_path / "out")
    )
    numbered_lines = [
        (file_id, line_no, line)
        for file_id, content in enumerate(FILE_CONTENTS)
        for line_no, line in enumerate(model.split_file_lines(content), 1)
    ]
    expected = [
        (file_id, line_no, len(line), model.decoded(line))
        for file_id, line_no, line in numbered_lines
    ]
    assert_rows(lines_df.select("file_id", "line_no", "n_bytes", "line"), expected)
    quarantine_df = spark.read.parquet(str(tmp_path / "out" / "quarantine"))
    assert_rows(
        quarantine_df.select("file_id", "line_no", "raw"),
        [row for row in numbered_lines if model.decoded(row[2]) is None],
    )


def test_written_lexicon_is_globally_sorted_and_round_trips(spark, tmp_path):
    word_counts = {f"{i:03}": 2**31 - 1 - i % 7 for i in range(200)}
    write_lexicon(
        frames.lexicon(spark, word_counts), str(tmp_path / "out"), num_files=5
    )
    files = sorted((tmp_path / "out").glob("part-*"))
    assert len(files) == 5
    assert "".join(file.read_text() for file in files) == "".join(
        f"({freq},{word})\n" for word, freq, _ in model.rank_lexicon(word_counts)
    )
    parsed_df = parse_lexicon_lines(read_lexicon_lines(spark, str(tmp_path / "out")))
    assert_rows(
        parsed_df.select("word", "freq", "position"), model.rank_lexicon(word_counts)
    )


def test_malformed_lexicon_lines_are_quarantined_with_source_location(spark, tmp_path):
    # The malformed lines are synthetic test data.
    lines = [
        (1, 0, 1, "(7,007)"),
        (1, 0, 2, "(7,007"),
        (1, 0, 2, "(7,007"),
        (2, 3, 1, None),
    ]
    merged_df = merge_word_counts(
        spark,
        made_up.write_tables(tmp_path / "in", lexicon_lines=lines),
        str(tmp_path / "out"),
    )
    assert_rows(merged_df, [("007", 7, 1)])
    assert_rows(spark.read.parquet(str(tmp_path / "out" / "quarantine")), lines[2:])


@pytest.mark.parametrize("resumable", [False, True])
def test_discover_command_end_to_end(spark, tmp_path, corpus, resumable):
    input_dir, lines = corpus
    state_args = [f"--state={tmp_path / 'state'}"] * resumable
    assert (
        cli.main(
            [
                "discover",
                input_dir,
                str(tmp_path / "out"),
                "--files=3",
                *state_args,
                *FLAGS,
            ]
        )
        == 0
    )
    assert read_output_lines(tmp_path / "out") == format_ranked_lines(
        model.sharded_words(lines, SETTINGS)
    )


def test_resumed_discover_command_processes_only_unfinished_shards(
    spark, tmp_path, corpus, monkeypatch
):
    input_dir, lines = corpus
    command = [
        "discover",
        input_dir,
        str(tmp_path / "out"),
        f"--state={tmp_path / 'state'}",
        "--wave=1",
        *FLAGS,
    ]
    shard_batches = []

    def interrupt_second_batch(df, settings):
        shard_batches.append({row.shard_id for row in df.collect()})
        if len(shard_batches) == 2:
            raise KeyboardInterrupt
        return judge(df, settings)

    monkeypatch.setattr("lexmine.maintenance.resumable.judge", interrupt_second_batch)
    with pytest.raises(KeyboardInterrupt):
        cli.main(command)
    monkeypatch.delattr("lexmine.maintenance.resumable.locate_in_shards")
    assert cli.main(command) == 0
    assert shard_batches == [
        {0},
        {1},
        *({shard_id} for shard_id in range(1, len(shard_batches) - 1)),
    ]
    assert read_output_lines(tmp_path / "out") == format_ranked_lines(
        model.sharded_words(lines, SETTINGS)
    )


def test_watch_command_processes_each_file_once(spark, tmp_path):
    text = "".join(filter(None, made_up.texts(100)))
    command = [
        "watch",
        write_input_files(tmp_path / "in", [text.encode()]),
        str(tmp_path / "state"),
        *FLAGS,
    ]
    assert (
        cli.main(command) == cli.main([*command, f"--output={tmp_path / 'out'}"]) == 0
    )
    assert read_output_lines(tmp_path / "out") == format_ranked_lines(
        model.words([model.clean(text)], SETTINGS)
    )


def test_top_command_prints_most_frequent_words(spark, corpus, capsys):
    input_dir, lines = corpus
    assert cli.main(["top", input_dir, "-k", "3", "--whole", *FLAGS]) == 0
    word_counts = model.words(
        [model.clean(b"".join(lines).decode(errors="ignore"))], SETTINGS
    )
    assert capsys.readouterr().out.splitlines() == [
        f"{word}\t{freq}" for word, freq, _ in model.rank_lexicon(word_counts)[:3]
    ]


def test_run_command_writes_result(spark, small_dir, tmp_path):
    assert cli.main(["run", "merge_word_counts", small_dir, str(tmp_path / "out")]) == 0
    result_df, stored_df = (
        spark.read.parquet(str(tmp_path / "out" / subdir))
        for subdir in ("result", "stored/lexicon")
    )
    assert Counter(result_df.collect()) == Counter(stored_df.collect()) != Counter()


def test_invalid_commands_report_errors_without_writing_output(
    spark, tmp_path, corpus, capsys
):
    input_dir, _ = corpus
    assert cli.main(["discover", input_dir, input_dir]) == 1
    assert cli.main(["discover", str(tmp_path / "nowhere"), str(tmp_path / "out")]) == 1
    assert cli.main(["discover", input_dir, str(tmp_path / "out"), "--max-len=1"]) == 1
    assert cli.main(["watch", str(tmp_path / "nowhere"), str(tmp_path / "out")]) == 1
    errors = capsys.readouterr().err
    assert all(
        message in errors
        for message in (
            "refusing to overwrite",
            "no input at",
            "max_len must be at least 2",
        )
    )
    assert not (tmp_path / "out").exists()
