"""Bag-of-words classification of records into categories.

The model is complement naive Bayes (Rennie et al., 2003), which is robust to class imbalance:
a record is assigned to the category whose *complement* gives its words the lowest likelihood.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from lexmine.functions import lattice
from lexmine.operators.joins import Lookup, total
from lexmine.operators.lexicon import most_frequent_value
from lexmine.operators.matching import Matcher
from lexmine.session import materialize


@dataclass(frozen=True)
class CategoryModel:
    """A vocabulary, a ``weight`` for each observed word-category pair, and a per-word ``bias`` for each category."""

    matcher: Matcher
    weights: Lookup
    categories: Lookup

    @classmethod
    def fit(cls, records: DataFrame, id_col: str, matcher: Matcher) -> CategoryModel:
        """Fit the model on cleaned records with a non-null ``category``."""
        labelled = records.filter(F.col("category").isNotNull()).select(
            id_col, "category", "clean"
        )
        words = _get_record_words(labelled, id_col, matcher)
        counts = materialize(
            words.groupBy("category", "word").agg(F.count("*").alias("uses"))
        )

        word_totals = Lookup.of(
            counts.groupBy("word").agg((F.sum("uses") + 1).alias("overall"))
        )
        sizes = labelled.groupBy("category").agg(F.count("*").alias("records"))
        sizes = sizes.join(
            counts.groupBy("category").agg(F.sum("uses").alias("uses")),
            "category",
            "left",
        )
        bias = F.ln(total(word_totals.table, "overall") - F.zeroifnull("uses"))
        categories = Lookup.of(
            sizes.select(
                "category",
                F.monotonically_increasing_id().alias("code"),
                "records",
                bias.alias("bias"),
            )
        )

        weight = F.ln(F.col("overall") / (F.col("overall") - F.col("uses")))
        weights = categories.join(word_totals.join(counts, ["word"]), ["category"])
        return cls(
            matcher,
            Lookup.of(weights.select("word", "code", weight.alias("weight"))),
            categories,
        )

    def predict(self, records: DataFrame, id_col: str) -> DataFrame:
        """Replace ``clean`` with ``predicted_category``, the top-scoring category that shares a word with the record.

        Records with no matching word fall back to the largest category, or null if the model has no categories.
        """
        words = _get_record_words(records.select(id_col, "clean"), id_col, self.matcher)
        sums = (
            self.weights.join(words, ["word"])
            .groupBy(id_col, "size", "code")
            .agg(F.sum("weight").alias("weight"))
        )
        # Round to whole millionths so that floating-point summation order cannot affect ties.
        score = F.rint((F.col("weight") + F.col("size") * F.col("bias")) * 1e6)
        scored = self.categories.join(sums, ["code"]).withColumn("score", score)
        top_categories = scored.groupBy(id_col).agg(
            most_frequent_value("category", "score").alias("best")
        )

        fallback_category = self.categories.table.agg(
            most_frequent_value("category", "records")
        ).first()[0]
        predicted = records.drop("clean").join(
            top_categories.hint("merge"), id_col, "left"
        )
        return predicted.withColumn(
            "predicted_category", F.ifnull("best", F.lit(fallback_category))
        ).drop("best")

    def save(self, path: str) -> None:
        """Write the model and its vocabulary to a new directory as Parquet."""
        lookups = {
            "words": self.matcher.lexicon,
            "weights": self.weights,
            "categories": self.categories,
        }
        for name, lookup in lookups.items():
            lookup.table.write.parquet(f"{path}/{name}")

    @classmethod
    def load(cls, spark: SparkSession, path: str) -> CategoryModel:
        """Load a model written by ``save``."""
        words, weights, categories = (
            spark.read.parquet(f"{path}/{name}")
            for name in ("words", "weights", "categories")
        )
        max_len = words.agg(F.max(F.length("word"))).first()[0] or 2
        return cls(
            Matcher(words, max_len),
            Lookup.of_stored(weights),
            Lookup.of_stored(categories),
        )


def _get_record_words(records: DataFrame, id_col: str, matcher: Matcher) -> DataFrame:
    """Return one row per record and distinct ``word``, with the record's distinct word count as ``size``."""
    bags = matcher.scan(
        records, id_col, "words", lattice.distinct_words, "array<string>", "word"
    )
    # Use explode_outer: explode would add a filter for empty arrays, running the matcher twice per record.
    exploded = bags.withColumn("size", F.size("words")).withColumn(
        "word", F.explode_outer("words")
    )
    return exploded.filter(F.col("word").isNotNull()).drop("clean", "words")
