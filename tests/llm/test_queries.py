import pytest
from pyspark.sql import functions as F

from lexmine.llm import queries, queries_sql
from tests.compare import assert_matches_sql
from tests.frames import create_df
from tests.llm.made_up import (
    DOCUMENTS_SCHEMA,
    make_edge_case_rows,
    with_conflicting_columns,
)

PER_DOCUMENT_QUERIES = [
    queries.token_file_index,
    queries.source_mix,
    queries.repeated_passages,
    queries.shard_placement,
    queries.near_duplicate_groups,
    queries.bpe_round_trip,
    queries.quality_verdicts,
    queries.predicted_languages,
]


@pytest.fixture(scope="module")
def hostile_dir(spark, tmp_path_factory):
    data_dir = tmp_path_factory.mktemp("hostile")
    rows = [
        (*row, [None, "xx"][n % 2], [None, "a", "b"][n % 3], None)
        for n, row in enumerate(make_edge_case_rows())
    ]
    # Synthetic text containing invalid UTF-8 bytes.
    invalid_utf8_df = create_df(
        spark, DOCUMENTS_SCHEMA, [(1, None, "xx", "a", 9)]
    ).withColumn("text", F.lit(b"a\xff \xe6").cast("string"))
    tables = {
        "documents": create_df(spark, DOCUMENTS_SCHEMA, rows)
        .union(invalid_utf8_df)
        .withColumn("a.b `c`", F.expr("map(1, doc_id)")),
        "labels": create_df(
            spark,
            "doc_id long, quality int",
            [(None, 1), (9004, None), (9006, 1), (9007, 0)],
        ),
    }
    for name, df in tables.items():
        with_conflicting_columns(df).write.parquet(str(data_dir / f"{name}.parquet"))
    return str(data_dir)


@pytest.mark.parametrize(
    "name", ["best_matches", "repeated_passages", "near_duplicate_groups"]
)
def test_job_matches_reference_sql(spark, medium_dir, checked_plans, name):
    assert assert_matches_sql(
        getattr(queries, name)(spark, medium_dir),
        getattr(queries_sql, name.upper()),
        medium_dir,
    )


@pytest.mark.parametrize("job", PER_DOCUMENT_QUERIES)
def test_job_preserves_row_count_on_edge_cases(spark, hostile_dir, checked_plans, job):
    assert len(job(spark, hostile_dir).collect()) == len(make_edge_case_rows()) + 1
