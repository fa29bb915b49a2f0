import pytest
from pyspark.sql import functions as F

from lexmine.operators import joins
from lexmine.operators.joins import Lookup
from tests import frames
from tests.compare import assert_rows, collect_rows


@pytest.fixture
def skewed(spark, monkeypatch):
    """Return a DataFrame where half the rows have join key 0, enough to trigger hot key detection."""
    monkeypatch.setattr(joins, "_HOT_KEY_SAMPLE", 0.5)
    monkeypatch.setattr(joins, "_ROWS_PER_SALT", 50)
    return spark.range(0, 2000, 1, 16).select(
        F.when(F.col("id") % 2 == 0, 0).when(F.col("id") > 9, F.col("id")).alias("key")
    )


@pytest.mark.parametrize("how", ["inner", "left", "semi", "anti"])
def test_non_broadcast_lookup_matches_standard_join(spark, skewed, no_broadcast, how):
    lookup_df = spark.range(0, 500, 3).selectExpr("id AS key", "-id AS value")
    lookup = Lookup.of(lookup_df)
    assert not lookup.small
    assert_rows(
        lookup.join(skewed, ["key"], how),
        collect_rows(skewed.join(lookup_df, "key", how)),
    )


def test_hot_key_is_salted_across_partitions(
    spark, skewed, no_broadcast, many_partitions
):
    joined_df = Lookup.of(spark.range(1).toDF("key")).join(skewed, ["key"])
    partition_sizes = [
        row["count"]
        for row in joined_df.groupBy(F.spark_partition_id()).count().collect()
    ]
    assert sum(partition_sizes) == 1000
    assert max(partition_sizes) < 500


def test_broadcast_size_check_includes_nested_strings(spark):
    def make_nested_df(text):
        return frames.create_df(
            spark,
            "key int, values array<struct<text: string>>",
            [(1, [{"text": text}]), (2, None)],
        )

    spark.conf.set(joins.BROADCAST_SETTING, "1000")
    try:
        assert Lookup.of(make_nested_df("x")).small
        assert not Lookup.of(make_nested_df("x" * 1000)).small
    finally:
        spark.conf.unset(joins.BROADCAST_SETTING)
