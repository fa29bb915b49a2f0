import os
import re
from contextlib import contextmanager
from pathlib import Path

import pytest
from pyspark.sql import DataFrameWriter

from lexmine.operators.joins import BROADCAST_SETTING
from lexmine.session import build_session
from tests import made_up


@pytest.fixture(scope="session")
def spark(tmp_path_factory):
    config = {
        "spark.sql.shuffle.partitions": "8",
        "spark.checkpoint.dir": str(tmp_path_factory.mktemp("checkpoints")),
        # Use a large UTC offset with daylight saving time to catch time zone dependencies.
        "spark.sql.session.timeZone": "America/Los_Angeles",
        "spark.ui.showConsoleProgress": "false",
        "spark.log.level": "ERROR",
        # The tests run thousands of tiny stages, each of which allocates new memory pages.
        "spark.driver.memory": "3g",
        "spark.buffer.pageSize": "1m",
        "spark.driver.extraJavaOptions": "-Xms3g -XX:+UseParallelGC -XX:ReservedCodeCacheSize=512m",
    }
    return build_session("local[*]", config)


def get_sample_dir(name: str) -> str:
    if "TEST_DATA_DIR" not in os.environ:
        pytest.skip("needs the sample tables; set TEST_DATA_DIR")
    return str(Path(os.environ["TEST_DATA_DIR"], name))


@pytest.fixture(scope="session")
def small_dir() -> str:
    return get_sample_dir("sf0.001")


@pytest.fixture(scope="session")
def medium_dir() -> str:
    return get_sample_dir("sf0.01")


@pytest.fixture(scope="session")
def odd_dir(tmp_path_factory) -> str:
    return made_up.write_tables(
        tmp_path_factory.mktemp("odd"), **made_up.make_edge_case_tables()
    )


@pytest.fixture
def no_broadcast(spark):
    """Treat every lookup table as too large to broadcast."""
    spark.conf.set(BROADCAST_SETTING, "-1")
    yield
    spark.conf.unset(BROADCAST_SETTING)


@pytest.fixture
def many_partitions(spark, monkeypatch):
    """Spread small inputs across many partitions to simulate a large dataset."""
    monkeypatch.setattr("lexmine.operators.ngrams.MIN_WINDOWS_PER_TASK", 1)
    spark.conf.set("spark.sql.adaptive.coalescePartitions.enabled", "false")
    yield
    spark.conf.unset("spark.sql.adaptive.coalescePartitions.enabled")


@pytest.fixture
def plans(spark, monkeypatch) -> list[str]:
    """Capture the physical plan of every DataFrame that is checkpointed, written or collected."""
    captured_plans = []

    def with_plan_capture(action):
        def wrapper(target, *args, **kwargs):
            df = target._df if isinstance(target, DataFrameWriter) else target
            captured_plans.append(df._jdf.queryExecution().executedPlan().toString())
            return action(target, *args, **kwargs)

        return wrapper

    actions = {
        type(spark.range(1)): ("checkpoint", "collect", "toArrow"),
        DataFrameWriter: ("parquet", "text"),
    }
    for cls, method_names in actions.items():
        for name in method_names:
            monkeypatch.setattr(cls, name, with_plan_capture(getattr(cls, name)))
    return captured_plans


@pytest.fixture
def checked_plans(plans):
    """Fail if any captured plan contains a Cartesian product, nested loop join or row-at-a-time Python UDF."""
    yield
    assert not [
        plan
        for plan in plans
        if re.search("CartesianProduct|NestedLoopJoin|BatchEvalPython", plan)
    ]


@pytest.fixture
def crash_before_publishing(monkeypatch):
    """Return a context manager that injects and expects a failure between a store's data write and its commit."""

    def crash(*_):
        raise InterruptedError("stopped by the test")

    @contextmanager
    def inject_crash():
        with monkeypatch.context() as patch, pytest.raises(
            Exception, match="stopped by the test"
        ):
            patch.setattr("lexmine.sources.folders.Folder.publish_text", crash)
            yield

    return inject_crash
