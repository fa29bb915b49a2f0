from pathlib import Path
from types import SimpleNamespace
from urllib.parse import urlparse

import pytest

from lexmine import session
from lexmine.sources.folders import to_arrow_uri


def test_intermediate_results_use_configured_checkpoint_dir(spark):
    checkpoint_dir = spark.conf.get(session.CHECKPOINT_DIR_KEY)
    assert checkpoint_dir in session.get_shared_dir(spark)
    assert all(
        checkpoint_dir in file
        for file in session.materialize_table(spark.range(3)).inputFiles()
    )


def test_cluster_requires_shared_checkpoint_dir():
    cluster_session = SimpleNamespace(
        conf={},
        sparkContext=SimpleNamespace(master="yarn", getCheckpointDir=lambda: None),
    )
    with pytest.raises(RuntimeError, match=session.CHECKPOINT_DIR_KEY):
        session.get_shared_dir(cluster_session)


def test_to_arrow_uri_rewrites_only_the_scheme():
    assert to_arrow_uri("s3a://bucket/s3a:/a%20b") == "s3://bucket/s3a:/a%20b"
    assert to_arrow_uri("hdfs://host/s3n:") == "hdfs://host/s3n:"


def test_per_table_config_does_not_leak_into_session(spark, monkeypatch):
    monkeypatch.delattr(type(spark.conf), "set")
    timezone_df = spark.range(1).selectExpr("current_timezone() AS zone")
    assert (
        session.materialize_table(
            timezone_df, {"spark.sql.session.timeZone": "Asia/Tokyo"}
        )
        .first()
        .zone
        == "Asia/Tokyo"
    )
    assert timezone_df.first().zone == "America/Los_Angeles"


def test_scratch_scope_cleans_up_only_its_own_tables_on_error(spark):
    shared_dir = Path(urlparse(session.get_shared_dir(spark)).path)
    unscoped_df = session.materialize_table(spark.range(3))
    paths_before = set(shared_dir.iterdir())
    with pytest.raises(KeyError), session.scratch_scope():
        assert (
            session.materialize(unscoped_df).count()
            == session.materialize_table(unscoped_df).count()
            == 3
        )
        assert len(set(shared_dir.iterdir()) - paths_before) == 2
        raise KeyError
    assert set(shared_dir.iterdir()) <= paths_before and unscoped_df.count() == 3
