"""A lexicon loaded incrementally, with one shard per week of records."""

from dataclasses import asdict

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from lexmine.functions.dates import week_start
from lexmine.operators.corpus import locate
from lexmine.operators.discovery import judge
from lexmine.operators.joins import Lookup
from lexmine.operators.ordering import Order
from lexmine.settings import DEFAULT, Settings
from lexmine.sources.store import Store, Table


def _merge_weeks(words: DataFrame) -> DataFrame:
    return words.groupBy("word").agg(
        F.sum("freq").alias("freq"),
        F.sum("weeks").alias("weeks"),
        F.min("first_week").alias("first_week"),
        F.max("last_week").alias("last_week"),
    )


TABLES = {
    "lexicon": Table(
        "word string, freq long, weeks long, first_week date, last_week date",
        _merge_weeks,
    ),
    "loaded_weeks": Table("week date"),
}


class WeeklyLexicon:
    """Aggregates word counts across calendar weeks. Loads are idempotent, and weeks may arrive in any order."""

    def __init__(
        self, spark: SparkSession, path: str, settings: Settings = DEFAULT
    ) -> None:
        self.store = Store(spark, path, TABLES, {"settings": asdict(settings)})
        self._settings = settings

    def load(
        self, docs: DataFrame, text_col: str, order_by: Order, time_col: str
    ) -> None:
        """Run discovery on the new weeks in ``docs``. Each week must be complete, as it is never reprocessed."""
        with self.store.update() as state:
            with_week = docs.withColumn("week", week_start(time_col))
            new_docs = Lookup.of_stored(state.read("loaded_weeks")).join(
                with_week, ["week"], "anti"
            )
            if new_docs.isEmpty():
                return
            state.add("loaded_weeks", new_docs.select("week").distinct())
            located = locate(
                new_docs.withColumn("shard_id", F.unix_date("week")), text_col, order_by
            )
            words = judge(located, self._settings)
            week = F.date_from_unix_date(F.col("shard_id").cast("int"))
            state.add(
                "lexicon",
                _merge_weeks(
                    words.withColumns(
                        {"weeks": F.lit(1), "first_week": week, "last_week": week}
                    )
                ),
            )

    def lexicon(self) -> DataFrame:
        """Return each ``word`` with its ``freq`` and the number of ``weeks`` that accepted it.

        ``first_week`` and ``last_week`` are the Mondays of the earliest and latest of those weeks.
        """
        return self.store.read("lexicon")
