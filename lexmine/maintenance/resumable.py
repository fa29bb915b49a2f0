"""Sharded word discovery that checkpoints its progress and can resume after an interruption."""

from collections.abc import Sequence
from dataclasses import asdict

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from lexmine.operators.corpus import locate_in_shards
from lexmine.operators.discovery import judge
from lexmine.operators.lexicon import merge_word_counts
from lexmine.operators.partitioning import cores
from lexmine.session import materialize, scratch_scope
from lexmine.settings import DEFAULT, Settings
from lexmine.sources.store import Store, Table

# About this many shards per core keeps all cores busy while a batch takes a minute or less.
SHARDS_PER_CORE = 8

TABLES = {
    "records": Table(
        "shard_id long, start long, byte_offset long, raw_bytes long, clean string"
    ),
    "shards": Table("shard_id long"),
    "shard_words": Table("shard_id long, word string, freq long"),
    "finished_shards": Table("shard_id long"),
    "lexicon": Table("word string, freq long, shards long"),
}


class ResumableDiscovery:
    """Processes shards in batches and commits each one, so an interruption loses at most one batch of work.

    If the path already holds a run, that run is resumed, provided the settings and input are
    unchanged. Records are persisted with their shard assignments, so a restart only scans the
    input once, to compute its checksum.
    """

    def __init__(
        self,
        docs: DataFrame,
        text_col: str,
        order_by: Sequence[str],
        path: str,
        settings: Settings = DEFAULT,
    ) -> None:
        self._settings = settings
        self.store = Store(
            docs.sparkSession, path, TABLES, {"settings": asdict(settings)}
        )
        metadata = self.store.state().notes
        checksum = _checksum(docs.select(*order_by, text_col))
        if metadata.get("checksum") != checksum:
            with scratch_scope(), self.store.update() as state:
                located = locate_in_shards(
                    docs, text_col, order_by, settings.shard_bytes
                )
                stored_records = state.read("records")
                if not state.version:
                    state.replace(
                        "shards",
                        state.add("records", located).select("shard_id").distinct(),
                    )
                # Sort keys can change without changing the row order, e.g. when Spark splits a file differently.
                elif _checksum(located.select(stored_records.columns)) != _checksum(
                    stored_records
                ):
                    raise ValueError(f"the job at {path} was started with other input")
                state.notes["checksum"] = checksum
        self._records, self._shards = self.store.read("records"), self.store.read(
            "shards"
        )
        self.shard_count = self._shards.count()

    def advance(self, max_shards: int) -> int:
        """Process and commit up to ``max_shards`` pending shards, and return the number processed."""
        with scratch_scope():
            batch = materialize(
                self._unfinished().orderBy("shard_id").limit(max_shards)
            )
            count, min_id, max_id = batch.agg(
                F.count("*"), F.min("shard_id"), F.max("shard_id")
            ).first()
            if count:
                # Batches run in shard order, so a range filter selects the batch and the scan skips other shards.
                records = self._records.filter(
                    F.col("shard_id").between(min_id, max_id)
                )
                with self.store.update() as state:
                    state.add("shard_words", judge(records, self._settings))
                    state.add("finished_shards", batch)
        return count

    def finish(self, shards_per_wave: int | None = None) -> DataFrame:
        """Process all pending shards, by default in batches of a few per core, then publish and return the lexicon."""
        if shards_per_wave is None:
            shards_per_wave = SHARDS_PER_CORE * cores(self._records)
        if shards_per_wave < 1:
            raise ValueError(
                f"a wave must have at least 1 shard, got {shards_per_wave}"
            )
        while self.advance(shards_per_wave) == shards_per_wave:
            continue
        if not self.store.state().notes.get("published"):
            with self.store.update() as state:
                state.replace("lexicon", merge_word_counts(state.read("shard_words")))
                state.notes["published"] = True
        return self.lexicon()

    def lexicon(self) -> DataFrame:
        """Return the published lexicon: ``word``, ``freq`` and the number of ``shards`` that accepted the word."""
        state = self.store.state()
        if not state.notes.get("published"):
            raise RuntimeError(f"the run at {self.store.path} is not finished")
        return state.read("lexicon")

    def _unfinished(self) -> DataFrame:
        return self._shards.join(self.store.read("finished_shards"), "shard_id", "anti")


def _checksum(df: DataFrame) -> list[int]:
    """Return the row count and an order-independent hash of the rows, which must be distinct."""
    return list(
        df.select(F.xxhash64("*").alias("hash"))
        .agg(F.count("*"), F.bit_xor("hash"))
        .first()
    )
