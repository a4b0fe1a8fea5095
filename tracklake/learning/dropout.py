"""Predict which tracks will drop out of a listener's next list."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tracklake.functions.numbers import clamp
from tracklake.learning.linear import fit_logistic
from tracklake.operators.lists import (
    LIST_KEY,
    track_appearances,
    lookback_cutoff,
    identified,
    track_history_window,
)
from tracklake.sources.catalog import read_source
from tracklake.sources.scratch import materialize


def build_dropout_examples(tracks: DataFrame) -> DataFrame:
    """Return each track's history to date and ``dropped`` label for every list that has a successor."""
    window = track_history_window()
    history = {
        "mean_rank": F.avg("list_rank").over(window),
        "first_list_no": F.min("list_no").over(window),
    }
    examples = (
        track_appearances(tracks)
        .withColumns(history)
        .filter(F.col("next_loaded_at").isNotNull())
    )
    return examples.withColumn("dropped", ~F.col("stays")).drop("stays")


def _build_feature_columns() -> list[Column]:
    """Build point-in-time features. Polynomial terms model the steep rise in risk near the bottom of a list."""
    list_length = F.greatest("last_rank", F.lit(1))
    relative_rank = clamp(F.col("list_rank") / list_length, 0.0, 1.0)
    lists_since_entry = F.col("list_no") - F.col("first_list_no") + 1
    return [
        relative_rank,
        relative_rank**4,
        relative_rank**12,
        clamp(F.col("mean_rank") / list_length, 0.0, 1.0) - relative_rank,
        F.coalesce(F.col("list_rank") - F.col("previous_rank"), F.lit(0)),
        F.col("previous_rank").isNull().cast("double"),
        (F.col("times_listed") == 1).cast("double"),
        F.log(list_length),
        F.log("times_listed"),
        F.col("times_listed") / lists_since_entry,
    ]


def predict_dropouts(tracks: DataFrame, test_days: int = 14) -> DataFrame:
    """Predict ``drop_probability`` for the last ``test_days`` days, training on outcomes known before that period."""
    cutoff = lookback_cutoff(identified(tracks), test_days)
    examples = materialize(build_dropout_examples(tracks))
    is_training = F.col("next_loaded_at") <= cutoff
    probability = fit_logistic(
        examples.filter(is_training), _build_feature_columns(), F.col("dropped")
    )
    scored = examples.filter(~is_training).withColumn("drop_probability", probability)
    return scored.select(
        *LIST_KEY, "track_id", "list_rank", "dropped", "drop_probability"
    )


def list_dropout_prediction(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return each track's dropout probability and actual outcome for the last two weeks of lists."""
    return predict_dropouts(read_source(spark, sf_dir, "top_tracks"))
