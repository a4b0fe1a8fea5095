"""Impute audio features for tracks that have none.

A track tends to sound like other tracks by the same artists, and like other tracks listed by the same listeners. A
regression combines the two signals. Both use leave-one-out means to avoid target leakage, so the regression inputs
are comparable between training tracks and tracks with missing features.
"""

from pyspark.sql import Column, DataFrame, Row, SparkSession
from pyspark.sql import functions as F

from tracklake.functions.numbers import clamp, in_range_or_null
from tracklake.functions.text import split_artists
from tracklake.learning.linear import fit_linear, is_held_out
from tracklake.operators.joins import lookup_join
from tracklake.sources.catalog import read_tracks_and_features
from tracklake.sources.scratch import materialize

# Features to impute and their valid ranges. A tempo of 0 means unknown.
TARGETS = {"danceability": (0.0, 1.0), "energy": (0.0, 1.0), "tempo": (1.0, 1000.0)}
GROUP_KINDS = ("artist", "listener")

# Smoothing pseudo-count: shrinks a group's mean towards the global mean by adding this many average tracks.
PRIOR_TRACKS = 0.5


def _build_memberships(tracks: DataFrame) -> DataFrame:
    """Return ``(track_id, kind, group)`` for each of a track's artists and listeners."""
    listings = (
        tracks.dropna(subset="track_id")
        .select("track_id", "artists_name", "listener_id")
        .distinct()
    )

    def build_group(kind: str, name: Column) -> Column:
        return F.struct(
            F.lit(kind).alias("kind"), F.xxhash64(F.lit(kind), name).alias("group")
        )

    artists = F.transform(
        split_artists(F.coalesce("artists_name", F.lit(""))),
        lambda name: build_group("artist", name),
    )
    groups = F.array_append(artists, build_group("listener", F.col("listener_id")))
    return listings.select("track_id", F.inline(groups)).distinct()


def _compute_group_deviations(
    tracks: DataFrame, training: DataFrame, global_means: Row
) -> DataFrame:
    """Compute the mean leave-one-out deviation from the global mean per listed track, feature and group kind."""
    deviations = training.select(
        "track_id",
        *((F.col(name) - F.lit(global_means[name])).alias(name) for name in TARGETS),
    )
    members = materialize(
        lookup_join(
            materialize(_build_memberships(tracks)), deviations, "track_id", "left"
        )
    )
    totals = members.groupBy("group").agg(
        *(F.sum(name).alias(f"sum_{name}") for name in TARGETS),
        *(F.count(name).alias(f"n_{name}") for name in TARGETS),
    )

    def average_for_kind(kind: str, value: Column, default: float) -> Column:
        return F.coalesce(F.avg(F.when(F.col("kind") == kind, value)), F.lit(default))

    signals = []
    for name in TARGETS:
        weight = F.col(f"n_{name}") - F.col(name).isNotNull().cast("int") + PRIOR_TRACKS
        deviation = F.coalesce(
            (F.col(f"sum_{name}") - F.coalesce(name, F.lit(0.0))) / weight, F.lit(0.0)
        )
        signals += [
            average_for_kind(kind, deviation, 0.0).alias(f"{kind}_{name}")
            for kind in GROUP_KINDS
        ]
        signals.append(
            average_for_kind("artist", PRIOR_TRACKS / weight, 1.0).alias(
                f"doubt_{name}"
            )
        )
    return lookup_join(members, totals, "group").groupBy("track_id").agg(*signals)


def estimate_features(tracks: DataFrame, features: DataFrame) -> DataFrame:
    """Estimate features for listed tracks that have none, and for holdout tracks to evaluate the model."""
    means = [
        F.avg(in_range_or_null(F.col(name), *bounds)).alias(name)
        for name, bounds in TARGETS.items()
    ]
    observed = (
        features.dropna(subset="track_id")
        .groupBy("track_id")
        .agg(*means)
        .withColumn("held_out", is_held_out())
    )
    observed = materialize(observed)
    is_training = ~F.col("held_out")
    training = observed.filter(is_training)
    global_means = training.agg(*(F.avg(name).alias(name) for name in TARGETS)).first()
    examples = materialize(
        _compute_group_deviations(tracks, training, global_means).join(
            observed, "track_id", "left"
        )
    )

    estimates = {}
    for name, bounds in TARGETS.items():
        artist_signal = F.col(f"artist_{name}")
        listener_signal = F.col(f"listener_{name}")
        # The interaction term gives the listener signal more weight when artist data is sparse.
        inputs = [
            artist_signal,
            listener_signal,
            listener_signal * F.col(f"doubt_{name}"),
        ]
        prediction = fit_linear(examples.filter(is_training), inputs, F.col(name))
        estimates[f"est_{name}"] = clamp(
            F.coalesce(prediction, F.lit(global_means[name])), *bounds
        )
    return examples.filter(F.col("held_out").isNull() | F.col("held_out")).select(
        "track_id",
        F.col("held_out").isNotNull().alias("held_out"),
        F.col("danceability").alias("true_danceability"),
        *(estimate.alias(name) for name, estimate in estimates.items()),
    )


def missing_feature_estimates(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Impute danceability, energy and tempo for tracks without features, using their artists and listeners."""
    return estimate_features(*read_tracks_and_features(spark, sf_dir))
