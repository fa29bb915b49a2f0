"""Jobs that persist an initial result and then update it incrementally."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from lexmine.functions.dates import week_start
from lexmine.maintenance.dictionary import Dictionary
from lexmine.maintenance.live_counts import IncrementalNgramCounts
from lexmine.maintenance.resumable import ResumableDiscovery
from lexmine.maintenance.weekly import WeeklyLexicon
from lexmine.plans.inputs import (
    FEED_ORDER,
    dictionary,
    load_feed_passages,
    load_raw_adverts,
    discover_lexicon,
)
from lexmine.sources.tables import load, resolve_output_dir


def discover_words_resume(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Run sharded discovery on half the shards, then resume from the checkpoint in a second run."""
    path = resolve_output_dir(spark, out_dir)
    adverts = load_raw_adverts(spark, data_dir)
    first_run = ResumableDiscovery(adverts, "body", FEED_ORDER, path)
    first_run.advance(max(1, first_run.shard_count // 2))
    return ResumableDiscovery(adverts, "body", FEED_ORDER, path).finish()


def lexicon_weekly_upsert(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Store a lexicon of the feed's earlier weeks, then upsert from the full feed, skipping weeks already loaded."""
    store = WeeklyLexicon(spark, resolve_output_dir(spark, out_dir))
    adverts = load_raw_adverts(spark, data_dir, "received_at")
    week = F.unix_date(week_start("received_at"))
    cutoff = adverts.agg(F.avg(week)).first()[0]
    for batch in (adverts.filter(week <= cutoff), adverts):
        store.load(batch, "body", FEED_ORDER, "received_at")
    return store.lexicon()


def dictionary_refresh(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Store the dictionary, then add words discovered in the feed and remove those rejected by reviewers."""
    store = Dictionary(spark, resolve_output_dir(spark, out_dir))
    store.start_from(dictionary(spark, data_dir))
    store.refresh(
        discover_lexicon(load_feed_passages(spark, data_dir)),
        load(spark, data_dir, "word_reviews"),
    )
    return store.entries()


def ngram_counts_apply_changes(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Store the adverts' n-gram counts, apply the change log, and return frequent n-grams whose counts changed."""
    store = IncrementalNgramCounts(spark, resolve_output_dir(spark, out_dir))
    store.start_from(load_raw_adverts(spark, data_dir, "ad_id"))
    return store.apply(load(spark, data_dir, "advert_changes"))
