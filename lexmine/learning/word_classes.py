"""Prediction of a word's class, such as manufacturer or location, from its neighbouring characters.

Uses a nearest-centroid classifier. The model is a table with at most one row per class and neighbour.
"""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from lexmine.operators.joins import Lookup
from lexmine.operators.lexicon import most_frequent_value


def get_known_classes(dictionary: DataFrame) -> DataFrame:
    """Return the ``known_class`` of each ``word`` whose dictionary entries agree on a single class."""
    classes = dictionary.groupBy("word").agg(
        F.min("word_class").alias("known_class"), F.max("word_class").alias("last")
    )
    return classes.filter("known_class = last").drop("last")


def build_usage_features(profiles: DataFrame) -> DataFrame:
    """Convert the output of ``build_word_profiles`` to a unit-length feature vector per word.

    Each feature's ``weight`` is the square root of its relative frequency for that word.
    """
    # Window partitions stay small because the alphabet size bounds the number of rows per word.
    relative_freq = F.col("cnt") / F.sum("cnt").over(Window.partitionBy("word"))
    return profiles.select("word", "feature", F.sqrt(relative_freq).alias("weight"))


def fit_centroids(features: DataFrame, classes: DataFrame) -> DataFrame:
    """Compute each class's unit-length centroid as rows of ``known_class``, ``feature`` and ``class_weight``."""
    sums = (
        features.join(classes, "word")
        .groupBy("known_class", "feature")
        .agg(F.sum("weight").alias("weight"))
    )
    norm = F.sqrt(F.sum(F.pow("weight", 2)).over(Window.partitionBy("known_class")))
    return sums.select(
        "known_class", "feature", (F.col("weight") / norm).alias("class_weight")
    )


def predict_classes(features: DataFrame, centroids: DataFrame) -> DataFrame:
    """Return each ``word`` with the ``predicted_class`` of its nearest centroid, or null if there are no centroids.

    A word that shares no feature with any class falls back to the class with the most distinct features.
    """
    model = Lookup.of(centroids)
    fallback = (
        model.table.groupBy("known_class")
        .count()
        .agg(most_frequent_value("known_class", "count"))
        .first()[0]
    )
    cosine = F.round(F.zeroifnull(F.sum(F.col("weight") * F.col("class_weight"))), 9)
    similarities = (
        model.join(features, ["feature"], "left")
        .groupBy("word", "known_class")
        .agg(cosine.alias("cosine"))
    )
    return similarities.groupBy("word").agg(
        F.ifnull(most_frequent_value("known_class", "cosine"), F.lit(fallback)).alias(
            "predicted_class"
        )
    )
