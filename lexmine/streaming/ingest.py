"""Streaming ingestion of the advert feed."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from lexmine.functions.text import clean
from lexmine.session import materialize
from lexmine.sources.store import State, Table
from lexmine.streaming.job import StreamJob


def _deduplicate_deliveries(deliveries: DataFrame) -> DataFrame:
    return deliveries.groupBy("ad_id").agg(
        F.max("line_id").alias("line_id"),
        F.max_by("clean", "line_id").alias("clean"),
        F.sum("deliveries").alias("deliveries"),
    )


class CleanCorpus(StreamJob):
    """Maintains the latest cleaned text for each advert, regardless of arrival order.

    Rows that are empty after cleaning go to the ``quarantine`` table and never overwrite existing text.
    """

    TABLES = {
        "corpus": Table(
            "ad_id long, line_id long, clean string, deliveries long",
            _deduplicate_deliveries,
        ),
        "quarantine": Table("ad_id long, line_id long, body string"),
    }

    def apply(self, batch: DataFrame, state: State) -> None:
        cleaned_df = materialize(
            batch.select("ad_id", "line_id", "body", clean("body").alias("clean"))
        )
        state.add("quarantine", cleaned_df.filter(F.col("clean") == ""))
        state.add(
            "corpus",
            _deduplicate_deliveries(
                cleaned_df.filter(F.col("clean") != "").withColumn(
                    "deliveries", F.lit(1)
                )
            ),
        )

    def corpus(self) -> DataFrame:
        """Return the highest ``line_id``, its ``clean`` text and the number of ``deliveries`` for each ``ad_id``."""
        return self.store.read("corpus")
