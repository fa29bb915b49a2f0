"""A persistent dictionary updated from discovered words and manual reviews."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from lexmine.sources.store import Store, Table

TABLES = {"entries": Table("word string, weight long, status string")}


def get_rejected_words(reviews: DataFrame) -> DataFrame:
    """Return each ``word`` whose latest non-null ``is_word`` label is false."""
    latest_label = F.max_by("is_word", F.struct("reviewed_at", "review_id")).alias(
        "is_word"
    )
    labels = (
        reviews.filter(F.col("is_word").isNotNull())
        .groupBy(F.col("candidate").alias("word"))
        .agg(latest_label)
    )
    return labels.filter(~F.col("is_word")).select("word")


class Dictionary:
    """Stores one entry per word. Each update publishes a full new version, so a failure leaves the previous one intact."""

    def __init__(self, spark: SparkSession, path: str) -> None:
        self.store = Store(spark, path, TABLES)

    def start_from(self, known_words: DataFrame) -> None:
        """Initialise the dictionary with each distinct ``word`` and its maximum ``weight``."""
        entries = (
            known_words.filter(F.col("word").isNotNull())
            .groupBy("word")
            .agg(F.max("weight").alias("weight"))
        )
        with self.store.update() as state:
            state.replace("entries", entries.withColumn("status", F.lit("kept")))

    def refresh(self, words: DataFrame, reviews: DataFrame) -> None:
        """Upsert the words with their ``freq`` as weight, then delete all rejected entries."""
        status = (
            F.when(F.isnull("freq"), "kept")
            .when(F.isnull("status"), "added")
            .otherwise("updated")
        )
        with self.store.update() as state:
            joined = state.read("entries").join(
                words.select("word", "freq"), "word", "full"
            )
            upserted = joined.select(
                "word",
                F.coalesce("freq", "weight").alias("weight"),
                status.alias("status"),
            )
            state.replace(
                "entries", upserted.join(get_rejected_words(reviews), "word", "anti")
            )

    def entries(self) -> DataFrame:
        """Return each ``word`` with its ``weight`` and its ``status`` from the last refresh."""
        return self.store.read("entries")
