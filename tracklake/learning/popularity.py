"""Predict track popularity from audio features."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tracklake.functions.numbers import clamp
from tracklake.learning.linear import fit_linear, is_held_out
from tracklake.operators.features import mean_features, mean_popularity
from tracklake.schemas import NUMERIC_FEATURES
from tracklake.sources.catalog import read_tracks_and_features
from tracklake.sources.scratch import materialize


def predict_popularity(
    tracks: DataFrame, features: DataFrame, tail_fraction: float = 0.02
) -> DataFrame:
    """Return the mean popularity and a ridge regression prediction (0 to 100) for each track with complete features.

    Inputs are winsorized at the training set's outer quantiles. Otherwise a single outlier, such as an energy given
    as a percentage, could dominate the fit or receive an extreme prediction.
    """
    examples = (
        mean_popularity(tracks).join(mean_features(features), "track_id").dropna()
    )
    examples = materialize(examples.withColumn("held_out", is_held_out()))
    training = examples.filter(~F.col("held_out"))
    limits = training.approxQuantile(
        list(NUMERIC_FEATURES), [tail_fraction, 1 - tail_fraction], tail_fraction / 10
    )
    inputs = [
        clamp(F.col(name), *bounds) if bounds else F.col(name)
        for name, bounds in zip(NUMERIC_FEATURES, limits)
    ]
    prediction = fit_linear(training, inputs, F.col("popularity"))
    scored = examples.select(
        "track_id", "held_out", "popularity", prediction.alias("predicted")
    )
    return scored.withColumn("predicted", clamp(F.col("predicted"), 0.0, 100.0))


def popularity_regression(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return actual and predicted popularity per track, with holdout tracks flagged for evaluation."""
    return predict_popularity(*read_tracks_and_features(spark, sf_dir))
