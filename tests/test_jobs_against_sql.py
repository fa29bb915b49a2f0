"""Test that every job with a reference SQL query matches its results and has a scalable query plan."""

import importlib
import importlib.util

import pytest

from lexmine.cli import get_table_jobs
from tests.compare import assert_matches_sql


def get_reference_sql(job) -> str | None:
    module_name = f"{job.__module__}_sql"
    return importlib.util.find_spec(module_name) and getattr(
        importlib.import_module(module_name), job.__name__.upper(), None
    )


JOBS = {name: job for name, job in get_table_jobs().items() if get_reference_sql(job)}


@pytest.mark.parametrize("name", JOBS)
def test_job_matches_sql_on_edge_cases(spark, odd_dir, checked_plans, name):
    assert (
        assert_matches_sql(
            JOBS[name](spark, odd_dir), get_reference_sql(JOBS[name]), odd_dir
        )
        > 0
    )


@pytest.mark.parametrize(
    "name",
    ["discover_words", "discover_words_global", "shard_words", "lexicon_run_audit"],
)
def test_job_matches_sql_on_sample_tables(spark, medium_dir, name):
    assert (
        assert_matches_sql(
            JOBS[name](spark, medium_dir), get_reference_sql(JOBS[name]), medium_dir
        )
        > 0
    )
