from collections import Counter
from itertools import cycle

import corpus_pipeline
from lexmine.llm.bpe import ByteBpe
from lexmine.llm.queries import BYTE_VOCABULARY, get_vocabulary_path
from tests.compare import assert_rows
from tests.frames import create_df
from tests.llm.made_up import (
    DOCUMENTS_SCHEMA,
    make_edge_case_rows,
    generate_text,
    with_conflicting_columns,
    split_words,
)


def documents(spark, rows):
    rows_with_metadata = zip(
        rows, cycle([None, *["kato"] * 7]), cycle([None, "a", "b"])
    )
    return create_df(
        spark,
        DOCUMENTS_SCHEMA,
        [
            (*row, lang, source, len(row[1] or ""))
            for row, lang, source in rows_with_metadata
        ],
    )


def test_each_stage_transforms_previous_stage_output(spark, tmp_path):
    clean_texts = {n: generate_text(n, 80 + n) for n in range(40)}
    passage = generate_text(500, 60)
    dirty_texts = {
        100: "12345 67890",
        101: clean_texts[1],
        102: f"{clean_texts[2]} addition",
        103: f"{generate_text(103, 90)}\n{passage}",
        104: f"{passage} {generate_text(104, 90)}",
        105: passage,
    }
    docs_df = documents(spark, (clean_texts | dirty_texts).items())
    with_conflicting_columns(docs_df).write.parquet(str(tmp_path / "documents.parquet"))
    encoded_df = corpus_pipeline.run(spark, str(tmp_path), str(tmp_path / "out"))

    results = [
        spark.read.parquet(str(tmp_path / "out" / name))
        for name, _ in corpus_pipeline.STAGES[:-1]
    ]
    assert all(result.dtypes == docs_df.dtypes for result in results)
    language_filtered, doc_deduped, substring_deduped, mixed = (
        result.collect() for result in results
    )
    assert {row.doc_id for row in language_filtered} == {
        *clean_texts,
        101,
        102,
        103,
        104,
        105,
    }
    assert {row.doc_id for row in doc_deduped} == {*clean_texts, 103, 104, 105}
    assert {row.doc_id: row.text for row in substring_deduped} == clean_texts | {
        103: f"{generate_text(103, 90)}\n",
        104: generate_text(104, 90),
    }
    assert all(row.n_chars == len(row.text) for row in substring_deduped)
    words_before, words_after = (
        sum(len(split_words(row.text)) for row in rows)
        for rows in (substring_deduped, mixed)
    )
    assert abs(words_after - 1.5 * words_before) < 0.02 * words_before
    assert set(mixed) <= set(substring_deduped) and max(Counter(mixed).values()) == 2
    decoded_df = ByteBpe(spark, get_vocabulary_path(BYTE_VOCABULARY)).decode(encoded_df)
    assert_rows(
        decoded_df.drop("ids"), [(row.doc_id, row.text.encode()) for row in mixed]
    )


def test_each_stage_handles_edge_cases(spark, tmp_path):
    docs_df = with_conflicting_columns(documents(spark, make_edge_case_rows()))
    results = {
        name: stage(spark, docs_df, str(tmp_path))
        for name, stage in corpus_pipeline.STAGES
    }
    output_ids = {
        name: Counter(row.doc_id for row in result.collect())
        for name, result in results.items()
    }
    input_ids = Counter(doc_id for doc_id, _ in make_edge_case_rows())
    assert input_ids - output_ids["language_id"] == Counter([-5, 9001, 9002, None])
    assert input_ids - output_ids["jaccard_join"] == Counter([9007])
    assert input_ids - output_ids["substring_dedup"] == Counter([9007, 9007])
    assert output_ids["source_mix"] and not {-5, 9001, 9002} & set(
        output_ids["source_mix"]
    )
    assert output_ids["byte_bpe"] == input_ids


def test_empty_input(spark, tmp_path):
    documents(spark, []).write.parquet(str(tmp_path / "documents.parquet"))
    assert corpus_pipeline.run(spark, str(tmp_path)).isEmpty()
