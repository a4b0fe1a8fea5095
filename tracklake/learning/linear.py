"""Linear models that are fitted by Spark ML and then applied as plain column expressions."""

from collections.abc import Sequence

from pyspark.ml.classification import LogisticRegression
from pyspark.ml.functions import array_to_vector
from pyspark.ml.regression import LinearRegression
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tracklake.sources.scratch import small_scans


def is_held_out() -> Column:
    """Return whether a track is in the holdout set: ids ending in a digit, about one in six."""
    return F.col("track_id").rlike(r"[0-9]\z")


def _build_training_examples(
    df: DataFrame, features: Sequence[Column], label: Column
) -> DataFrame:
    vector = array_to_vector(F.array(*(feature.cast("double") for feature in features)))
    return df.filter(label.isNotNull()).select(
        vector.alias("features"), label.cast("double").alias("label")
    )


def _weighted_sum(
    features: Sequence[Column], weights: Sequence[float], intercept: float
) -> Column:
    return sum(
        (feature * float(weight) for feature, weight in zip(features, weights)),
        F.lit(intercept),
    )


def _constant_label(examples: DataFrame) -> Column | None:
    """Return the label as a literal if it is constant, a null literal if there are no labels, or None otherwise."""
    min_label, max_label = examples.agg(F.min("label"), F.max("label")).first()
    return F.lit(min_label).cast("double") if min_label == max_label else None


def fit_linear(
    df: DataFrame, features: Sequence[Column], label: Column, reg_param: float = 1e-3
) -> Column:
    """Fit a ridge regression on non-null ``features`` in one pass over ``df`` and return the prediction column."""
    examples = _build_training_examples(df, features, label)
    if (constant := _constant_label(examples)) is not None:
        return constant
    model = LinearRegression(solver="normal", regParam=reg_param).fit(examples)
    return _weighted_sum(features, model.coefficients.toArray(), model.intercept)


def fit_logistic(
    df: DataFrame, features: Sequence[Column], label: Column, reg_param: float = 1e-4
) -> Column:
    """Fit a logistic regression on non-null ``features`` and return the probability that ``label`` is true."""
    examples = _build_training_examples(df, features, label)
    if (constant := _constant_label(examples)) is not None:
        return constant
    # Each iteration reads a task's examples as dense vectors, many times their on-disk size, so keep partitions small.
    with small_scans(df.sparkSession):
        model = LogisticRegression(regParam=reg_param, maxIter=30, tol=1e-4).fit(
            examples
        )
    return 1 / (
        1
        + F.exp(-_weighted_sum(features, model.coefficients.toArray(), model.intercept))
    )
