"""N-gram counts maintained incrementally from advert upserts and deletes."""

from collections.abc import Iterator

import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from lexmine.functions.text import clean
from lexmine.operators.joins import Lookup
from lexmine.operators.ngrams import sorted_ngram_counts
from lexmine.operators.partitioning import cores, repartition_by_keys
from lexmine.operators.passages import build_record_passages
from lexmine.session import materialize
from lexmine.settings import DEFAULT, Settings
from lexmine.sources.sorted_files import map_key_ranges
from lexmine.sources.store import State, Store, Table

CHANGE_KINDS = ("upsert", "delete")

_STRINGS_PER_RANGE = 2_000_000


def _get_latest_bodies(bodies: DataFrame) -> DataFrame:
    return (
        bodies.groupBy("ad_id")
        .agg(F.max(F.struct("version", "clean")).alias("newest"))
        .select("ad_id", "newest.*")
    )


def _sum_counts(counts: DataFrame) -> DataFrame:
    return counts.groupBy("gram").agg(F.sum("freq").alias("freq")).filter("freq != 0")


# A deleted advert is kept as a tombstone with empty text, so a late-arriving older change cannot restore it.
TABLES = {
    "bodies": Table(
        "ad_id long, version struct<changed_at: timestamp_ntz, change_id: long>, clean string",
        _get_latest_bodies,
    ),
    "counts": Table(
        "gram string, freq long", _sum_counts, sorted_by="gram", partial_rows=True
    ),
    "quarantine": Table(
        "change_id long, ad_id long, change_kind string, changed_at timestamp_ntz, body string",
        lambda changes: changes.distinct(),
    ),
}


class IncrementalNgramCounts:
    """Exact counts of every n-gram of up to ``max_len`` characters in the current advert bodies."""

    def __init__(
        self, spark: SparkSession, path: str, settings: Settings = DEFAULT
    ) -> None:
        self.store = Store(spark, path, TABLES, {"max_len": settings.max_len})
        self._settings = settings

    def start_from(self, adverts: DataFrame) -> None:
        """Initialize the counts from a snapshot, using the ``body`` with the highest ``line_id`` per ``ad_id``."""
        bodies = adverts.groupBy("ad_id").agg(
            clean(F.max_by("body", "line_id")).alias("clean")
        )
        with self.store.update() as state:
            state.replace("bodies", bodies)
            state.replace(
                "counts",
                self._counted(repartition_by_keys(state.read("bodies"), "ad_id")),
                in_order=True,
            )

    def apply(self, changes: DataFrame) -> DataFrame:
        """Merge the latest change for each advert, unless the stored version is the same or newer.

        Only changed adverts are recounted. Returns ``gram``, ``old_freq`` and ``new_freq`` for
        n-grams whose count changed and is at least ``min_count`` before or after the update.
        """
        is_valid_kind = F.col("change_kind").isin(*CHANGE_KINDS).eqNullSafe(True)
        with self.store.update() as state:
            state.add("quarantine", changes.filter(~is_valid_kind).distinct())
            updates = materialize(
                _filter_newer_changes(changes.filter(is_valid_kind), state)
            )
            previous_counts = state.increments("counts")
            deltas = state.add("counts", self._differences(updates), in_order=True)
            state.add("bodies", updates)
        return _find_frequent_count_changes(
            previous_counts, deltas, self._settings.min_count
        )

    def counts(self) -> DataFrame:
        """Return each ``gram`` that currently occurs, with its ``freq``."""
        return self.store.read("counts")

    def _differences(self, updates: DataFrame) -> DataFrame:
        weighted = F.stack(
            F.lit(2), F.col("clean"), F.lit(1), F.col("old_clean"), F.lit(-1)
        ).alias("clean", "weight")
        return self._counted(
            repartition_by_keys(updates.filter("clean != old_clean"), "ad_id").select(
                weighted
            )
        )

    def _counted(self, records: DataFrame) -> DataFrame:
        return sorted_ngram_counts(
            materialize(build_record_passages(records, self._settings.max_len)),
            self._settings.max_len,
        )


def _filter_newer_changes(changes: DataFrame, state: State) -> DataFrame:
    """Return each advert's latest change if newer than the stored version, with the ``old_clean`` text it replaces."""
    text = clean(F.when(F.col("change_kind") == "upsert", F.col("body")))
    latest = _get_latest_bodies(
        changes.select(
            "ad_id",
            F.struct("changed_at", "change_id").alias("version"),
            text.alias("clean"),
        )
    )
    existing = Lookup.of(changes.select("ad_id").distinct()).join(
        state.increments("bodies"), ["ad_id"], "semi"
    )
    joined = latest.join(
        _get_latest_bodies(existing).toDF("ad_id", "old_version", "old_clean"),
        "ad_id",
        "left",
    )
    return joined.filter("old_version IS NULL OR version > old_version").fillna(
        {"old_clean": ""}
    )


def _find_frequent_count_changes(
    previous_counts: DataFrame, deltas: DataFrame, min_count: int
) -> DataFrame:
    """Return the n-grams whose count changed and is at least ``min_count`` before or after the deltas.

    Both tables are sorted, so they are compared by key range, which avoids shuffling the many rare n-grams.
    """

    def compare_range(old: pa.Table, delta: pa.Table) -> Iterator[pa.RecordBatch]:
        old = old.filter(pc.is_in(old["gram"], delta["gram"]))
        tables = [
            old.append_column("old", old["freq"]),
            delta.append_column("old", pc.multiply(delta["freq"], 0)),
        ]
        sums = (
            pa.concat_tables(tables)
            .group_by("gram", use_threads=False)
            .aggregate([("old", "sum"), ("freq", "sum")])
        )
        counts = pa.table(
            {
                "gram": sums["gram"],
                "old_freq": sums["old_sum"],
                "new_freq": sums["freq_sum"],
            }
        )
        old_freq = pc.field("old_freq")
        new_freq = pc.field("new_freq")
        yield from counts.filter(
            (old_freq != new_freq) & ((old_freq >= min_count) | (new_freq >= min_count))
        ).to_batches()

    num_ranges = max(
        cores(previous_counts),
        (previous_counts.count() + 4 * deltas.count()) // _STRINGS_PER_RANGE,
    )
    return map_key_ranges(
        [previous_counts, deltas],
        "gram",
        num_ranges,
        compare_range,
        "gram string, old_freq long, new_freq long",
    )
