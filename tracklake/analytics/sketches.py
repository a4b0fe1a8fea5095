"""Approximate aggregates from bounded-size, mergeable sketches. Sketches are built per task and shuffled instead of rows."""

import math

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tracklake.functions.text import split_artists
from tracklake.functions.times import truncate_to_week
from tracklake.plans.models import publish_table
from tracklake.sources.catalog import read_source
from tracklake.sources.lake import Lake

# Pre-merge the per-task sketches in this many groups so that no single task has to merge them all.
MERGE_GROUPS = 256


def build_weekly_artist_sketches(tracks: DataFrame, precision: int = 14) -> DataFrame:
    """Build a HyperLogLog ``sketch`` of listeners per artist and week (by default at most 16 KB, about 0.8% error)."""
    valid_tracks = tracks.dropna(subset=["loaded_at", "artists_name"])
    return (
        valid_tracks.select(
            truncate_to_week("loaded_at").alias("week_start"),
            "artists_name",
            "listener_id",
        )
        .distinct()
        .withColumn("artist_name", F.explode(split_artists(F.col("artists_name"))))
        .groupBy("artist_name", "week_start")
        .agg(F.hll_sketch_agg("listener_id", precision).alias("sketch"))
    )


def estimate_reach(sketches: DataFrame) -> DataFrame:
    """Estimate distinct listeners per artist across all weeks. Filter ``sketches`` first to limit the date range."""
    return sketches.groupBy("artist_name").agg(
        F.hll_sketch_estimate(F.hll_union_agg("sketch")).alias("listeners")
    )


def find_heavy_hitters(tracks: DataFrame, min_share: float = 0.001) -> DataFrame:
    """Find tracks that account for at least ``min_share`` of the rows, using a frequent-items sketch.

    The sketch is sized to bound the count error at a quarter of ``min_share``, so the result includes every
    qualifying track and no track below half of ``min_share``.
    """
    num_counters = math.ceil(12 / min_share)
    max_results = math.ceil(2 / min_share)
    estimates = F.inline(F.expr(f"approx_top_k_estimate(sketch, {max_results})")).alias(
        "track_id", "estimated_rows"
    )
    return (
        tracks.filter(F.col("track_id").isNotNull())
        .select(
            "track_id", (F.spark_partition_id() % MERGE_GROUPS).alias("merge_group")
        )
        .groupBy("merge_group")
        .agg(
            F.expr(f"approx_top_k_accumulate(track_id, {num_counters})").alias(
                "sketch"
            ),
            F.count("*").alias("rows"),
        )
        # Without a grouping key an empty task would emit an empty sketch, which Spark cannot serialise.
        .groupBy(F.lit("all"))
        .agg(
            F.expr(f"approx_top_k_combine(sketch, {num_counters})").alias("sketch"),
            F.sum("rows").alias("total_rows"),
        )
        .select(estimates, "total_rows")
        .filter(F.col("estimated_rows") >= 0.75 * min_share * F.col("total_rows"))
    )


def approx_artist_reach(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Estimate each artist's weekly and overall listeners from the stored sketches. Overall rows have a null week."""
    sketches = build_weekly_artist_sketches(read_source(spark, sf_dir, "top_tracks"))
    stored_sketches = publish_table(
        Lake.scratch(spark), "inter", "artist_week_sketches", sketches
    )
    weekly_reach = stored_sketches.select(
        "artist_name", "week_start", F.hll_sketch_estimate("sketch").alias("listeners")
    )
    return weekly_reach.unionByName(
        estimate_reach(stored_sketches), allowMissingColumns=True
    )


def approx_heavy_tracks(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Find tracks that account for at least 0.1% of all ``top_tracks`` rows."""
    return find_heavy_hitters(read_source(spark, sf_dir, "top_tracks"))
