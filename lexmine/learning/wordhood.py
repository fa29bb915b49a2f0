"""Classification of candidate n-grams as words or non-words, trained on human review labels."""

from collections.abc import Sequence

from pyspark.ml import PipelineModel
from pyspark.ml.functions import array_to_vector
from pyspark.ml.regression import GeneralizedLinearRegression
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from lexmine.operators.ordering import top_per_group
from lexmine.operators.partitioning import materialize_in_stable_order
from lexmine.operators.scores import freedom

COHESION_GRID = tuple(range(10, 201, 10))
FREEDOM_GRID = tuple(tenths / 10 for tenths in range(5, 31))


def majority_vote_labels(reviews: DataFrame) -> DataFrame:
    """Return the majority-vote ``label`` for each ``gram``, dropping ties."""
    votes = reviews.select("review_id", "candidate", "is_word").dropna().distinct()
    margin = F.sum(F.when(F.col("is_word"), 1).otherwise(-1)).alias("lead")
    return (
        votes.groupBy("candidate")
        .agg(margin)
        .filter("lead != 0")
        .selectExpr("candidate AS gram", "lead > 0 AS label")
    )


def fit_thresholds(
    examples: DataFrame,
    cohesion_grid: Sequence[int] = COHESION_GRID,
    freedom_grid: Sequence[float] = FREEDOM_GRID,
) -> DataFrame:
    """Grid-search the thresholds with the best ``f1`` per ``gram_len`` on scored, labelled n-grams.

    Ties are broken in favour of the stricter thresholds.
    """
    grid = examples.withColumn("min_cohesion", F.explode(F.lit(list(cohesion_grid))))
    grid = grid.withColumn("min_freedom", F.explode(F.lit(list(freedom_grid))))
    accepted = (F.col("cohesion") >= F.col("min_cohesion")) & (
        freedom() > F.col("min_freedom")
    )
    metrics = grid.groupBy(
        F.length("gram").alias("gram_len"), "min_cohesion", "min_freedom"
    ).agg(
        F.count("*").alias("examples"),
        F.try_divide(
            2 * F.count_if(accepted & F.col("label")),
            F.count_if(accepted) + F.count_if("label"),
        ).alias("f1"),
        F.bool_or("label").alias("has_words"),
    )
    order = [F.desc("f1"), F.desc("min_freedom"), F.desc("min_cohesion")]
    return top_per_group(metrics.filter("has_words"), ["gram_len"], order, 1).drop(
        "has_words", "position"
    )


def fit_word_classifier(examples: DataFrame) -> PipelineModel:
    """Fit a logistic regression on scored, labelled n-grams. Return an empty model unless both labels occur."""
    training = materialize_in_stable_order(
        _with_features(examples).select(
            "gram", "features", F.col("label").cast("double")
        ),
        "gram",
    )
    if training.select("label").distinct().count() < 2:
        return PipelineModel([])
    return PipelineModel(
        [
            GeneralizedLinearRegression(family="binomial", regParam=1e-3, tol=1e-4).fit(
                training
            )
        ]
    )


def predict_word_probability(scored: DataFrame, model: PipelineModel) -> DataFrame:
    """Add the ``probability`` that each scored n-gram is a word, defaulting to 0.5 if the model is empty."""
    if not model.stages:
        return scored.withColumn("probability", F.lit(0.5))
    predicted = model.transform(_with_features(scored))
    return predicted.select(
        *scored.columns, F.round("prediction", 6).alias("probability")
    )


def _with_features(scored: DataFrame) -> DataFrame:
    log_freq = F.ln("freq")
    log_cohesion = F.ln("cohesion")
    length = F.length("gram")
    features = [
        *(
            log_freq,
            log_cohesion,
            F.col("left_entropy"),
            F.col("right_entropy"),
            freedom(),
        ),
        *(length, length == 2, length == 3),
        # Normalise entropy by log frequency, its upper bound. Quadratic terms model saturation at high scores.
        *(
            freedom() / F.log1p("freq"),
            log_cohesion * log_cohesion,
            freedom() * freedom(),
            log_cohesion * freedom(),
        ),
    ]
    return scored.withColumn(
        "features",
        array_to_vector(F.array(*(feature.cast("double") for feature in features))),
    )
