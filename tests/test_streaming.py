import random
from datetime import timedelta
from pathlib import Path

import pytest

from lexmine import Settings
from lexmine.session import get_shared_dir
from lexmine.sources.tables import SCHEMAS, stream_table
from lexmine.streaming.ingest import CleanCorpus
from lexmine.streaming.monitors import UnknownFragments, WordWindows
from tests import frames, made_up
from tests.compare import assert_rows
from tests.frames import dictionary
from tests.made_up import MONDAY

SETTINGS = Settings(5, 4, 20, 1.0)
TEXTS = made_up.texts(240)


def make_advert(line_id, body, ad_id=1, day=0, delay=timedelta(0)):
    posted = MONDAY + timedelta(days=day)
    return (
        line_id,
        ad_id,
        None,
        None,
        None if delay is None else posted,
        posted + (delay or timedelta(0)),
        body,
    )


def make_batch_df(spark, rows):
    return frames.create_df(spark, SCHEMAS["adverts"], rows)


def day(offset):
    return (MONDAY + timedelta(days=offset)).date()


def test_ingestion_recovers_from_crash_and_handles_late_rows(
    spark, tmp_path, crash_before_publishing
):
    landing_dir = str(tmp_path / "landing")
    job_dir = str(tmp_path / "job")

    def append_to_landing(*rows):
        make_batch_df(spark, rows).write.mode("append").parquet(landing_dir)

    def run_ingestion():
        CleanCorpus(spark, job_dir).catch_up(
            stream_table(spark, landing_dir, "adverts", files_per_batch=2)
        )

    append_to_landing(make_advert(5, "newest!"), make_advert(6, "other", ad_id=2))
    run_ingestion()
    append_to_landing(
        make_advert(3, "late"), make_advert(9, "！"), make_advert(7, None, ad_id=3)
    )
    with crash_before_publishing():
        run_ingestion()
    run_ingestion()
    job = CleanCorpus(spark, job_dir)
    assert_rows(job.corpus(), [(1, 5, "newest", 2), (2, 6, "other", 1)])
    assert_rows(job.store.read("quarantine"), [(1, 9, "！"), (3, 7, None)])


def test_batch_replay_is_idempotent(spark, tmp_path):
    for batch_id in (0, 0, 1):
        CleanCorpus(spark, str(tmp_path)).process(
            make_batch_df(spark, [make_advert(batch_id, "ab")]), batch_id
        )
    assert_rows(CleanCorpus(spark, str(tmp_path)).corpus(), [(1, 1, "ab", 2)])


@pytest.fixture(params=[0, 2], ids=["merged", "recounted in place"])
def either_update(request, monkeypatch):
    monkeypatch.setattr("lexmine.operators.running_counts.MERGED_SHARE", request.param)


def test_windows_aggregate_across_batches_and_exclude_late_rows(spark, tmp_path):
    job = WordWindows(
        spark, str(tmp_path), dictionary(spark, "aa", "aa", "a"), Settings(min_count=3)
    )
    late_rows = [
        make_advert(2, "aaaa", delay=timedelta(hours=48, microseconds=1)),
        make_advert(3, "aaaa", delay=None),
    ]
    job.process(
        make_batch_df(
            spark,
            [make_advert(1, "a,aa", day=5, delay=timedelta(hours=48)), *late_rows],
        ),
        0,
    )
    job.process(make_batch_df(spark, [make_advert(4, "aa", day=0)]), 1)
    assert_rows(job.frequent_words(), [(day(-1), "aa", 3, 2), (day(0), "aa", 3, 2)])
    assert_rows(job.store.read("set_aside").select("line_id"), [(2,), (3,)])


def test_unknown_fragments_are_counted_across_batches(spark, tmp_path):
    job = UnknownFragments(spark, str(tmp_path), dictionary(spark, "aa"))
    job.process(
        make_batch_df(
            spark,
            [make_advert(1, "xyaaxy", day=3), make_advert(2, "xyxyxyxyxy", day=9)],
        ),
        0,
    )
    job.process(
        make_batch_df(
            spark,
            [
                make_advert(3, "x,y", day=1),
                make_advert(4, "zaaaxy", day=2),
                make_advert(5, "zz"),
            ],
        ),
        1,
    )
    assert_rows(job.recurring(), [("xy", 4, day(1), day(3))])


def test_stream_rejects_restart_with_different_settings(spark, tmp_path):
    CleanCorpus(spark, str(tmp_path)).process(
        make_batch_df(spark, [make_advert(1, "ab")]), 0
    )
    with pytest.raises(ValueError, match="other settings"):
        CleanCorpus(spark, str(tmp_path), SETTINGS).process(
            make_batch_df(spark, [make_advert(2, "ab")]), 1
        )
