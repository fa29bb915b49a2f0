import pytest

from lexmine.operators import partitioning


def make_parquet_table(spark, path, files):
    spark.range(1000, numPartitions=files).write.parquet(str(path))
    return spark.read.parquet(str(path))


@pytest.fixture(autouse=True)
def four_cores(monkeypatch):
    monkeypatch.setattr(partitioning, "cores", lambda df: 4)


def test_repartitions_small_table_with_few_files_even_after_join(spark, tmp_path):
    df = make_parquet_table(spark, tmp_path / "table", files=1).join(
        spark.range(10**12), "id"
    )
    assert partitioning.ensure_min_parallelism(df, "id") is not df


def test_skips_repartition_with_one_file_per_core(spark, tmp_path):
    df = make_parquet_table(spark, tmp_path / "table", files=4)
    assert partitioning.ensure_min_parallelism(df, "id") is df


def test_skips_repartition_with_few_large_files(spark, tmp_path, monkeypatch):
    monkeypatch.setattr(partitioning, "ROW_GROUP_BYTES", 100)
    df = make_parquet_table(spark, tmp_path / "table", files=1)
    assert partitioning.ensure_min_parallelism(df, "id") is df
