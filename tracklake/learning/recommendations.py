"""Recommend the tracks that are most popular in a listener's taste community.

A track's score is the share of the community that lists it, smoothed with one average listener so that it falls back
to global popularity when the community has no data. The number of communities grows with the number of listeners. A
fixed-rank matrix factorisation has to merge them, and on large tables barely outperforms global popularity.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tracklake.learning.communities import assign_listener_communities
from tracklake.operators.joins import (
    TILE_ROWS,
    explode_tiles,
    lookup_join,
    repartition_by_keys,
)
from tracklake.operators.lists import lookback_cutoff, identified
from tracklake.operators.ranking import add_row_index, top_k
from tracklake.sources.catalog import read_source
from tracklake.sources.scratch import materialize


def _build_charts(pairs: DataFrame, members: DataFrame) -> DataFrame:
    """Build the global chart (null ``community``) and then each community's chart, with one running ``place`` index."""
    totals = materialize(pairs.groupBy("track_id").agg(F.count("*").alias("audience")))
    labelled = lookup_join(
        pairs, members.select("listener_id", "community"), "listener_id"
    )
    counts = materialize(
        labelled.groupBy("community", "track_id").agg(F.count("*").alias("peers"))
    )
    entries = (
        lookup_join(counts, totals, "track_id")
        .unionByName(totals, allowMissingColumns=True)
        .fillna(0, "peers")
    )
    return add_row_index(
        entries, ["community", F.desc("peers"), F.desc("audience"), "track_id"], "place"
    )


def _select_candidate_positions(
    members: DataFrame, charts: DataFrame, k: int, tile_rows: int
) -> DataFrame:
    """Select the top positions of each listener's community chart, plus the global chart's if it is too short."""
    chart_ranges = charts.groupBy("community").agg(
        F.min("place").alias("start"), F.count("*").alias("length")
    )
    sizes = members.groupBy("community").agg(F.count("*").alias("community_listeners"))
    limit = F.col("links") + k
    community_range = F.struct("start", F.least("length", limit).alias("count"))
    global_range = F.struct(F.lit(0).cast("long").alias("start"), limit.alias("count"))
    ranges = F.when(F.col("length") >= limit, F.array(community_range)).otherwise(
        F.array(community_range, global_range)
    )
    tiles = materialize(
        lookup_join(members, chart_ranges.join(sizes, "community"), "community")
        .select("listener_id", "community_listeners", F.inline(ranges))
        .withColumn("tile", explode_tiles(F.col("count"), tile_rows))
    )
    tile_start = F.col("start") + F.col("tile").cast("long") * tile_rows
    tile_end = F.least(tile_start + tile_rows, F.col("start") + F.col("count"))
    position = F.explode(F.sequence(tile_start, tile_end - 1)).alias("place")
    return repartition_by_keys(tiles, ["listener_id", "tile"]).select(
        "listener_id", "community_listeners", position
    )


def rank_unseen_tracks(
    pairs: DataFrame, members: DataFrame, k: int, tile_rows: int = TILE_ROWS
) -> DataFrame:
    """Return each listener's top ``k`` tracks not in ``pairs``, with the same result as scoring every track.

    For a listener with ``n`` known tracks, the first ``k + n`` chart positions must contain the top ``k`` unseen
    tracks. The cost therefore scales with the size of ``pairs``, not with listeners times tracks.
    """
    charts = _build_charts(pairs, members)
    candidates = lookup_join(
        _select_candidate_positions(members, charts, k, tile_rows), charts, "place"
    )
    score = (F.col("peers") + F.col("audience") / max(members.count(), 1)) / (
        F.col("community_listeners") + 1
    )
    unseen = candidates.join(pairs, ["listener_id", "track_id"], "left_anti")
    scored = unseen.groupBy("listener_id", "track_id").agg(F.max(score).alias("score"))
    return top_k(scored, ["listener_id"], [F.desc("score"), "track_id"], k)


def recommend(tracks: DataFrame, k: int = 10, test_days: int = 14) -> DataFrame:
    """Recommend from rows before the last ``test_days`` days, flagging tracks the listener later listed as a ``hit``.

    Use ``test_days=0`` to train on all rows when generating recommendations for serving.
    """
    valid_rows = identified(tracks)
    is_training = F.col("loaded_at") <= lookback_cutoff(valid_rows, test_days)
    pairs = materialize(
        valid_rows.groupBy("listener_id", "track_id").agg(
            F.bool_or(is_training).alias("early")
        )
    )
    training = pairs.filter("early").drop("early")
    recommendations = rank_unseen_tracks(
        training, assign_listener_communities(training), k
    )
    evaluated = recommendations.join(
        pairs.filter(~F.col("early")), ["listener_id", "track_id"], "left"
    )
    return evaluated.select(
        "listener_id",
        "track_id",
        "position",
        "score",
        F.col("early").isNotNull().alias("hit"),
    )


def track_recommendations(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Recommend ten unseen tracks per listener and evaluate them against the last two weeks."""
    return recommend(read_source(spark, sf_dir, "top_tracks"))
