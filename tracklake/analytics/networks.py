"""Graph analytics on the stored lists: entity resolution for recordings and artist collaboration ranking."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tracklake.functions.text import split_artists
from tracklake.operators.features import exclude_matching_tracks, track_ids
from tracklake.operators.graphs import connected_components, page_rank
from tracklake.operators.joins import lookup_join, tiled_join
from tracklake.operators.names import NAME, normalise_names, distinct_track_names
from tracklake.operators.ranking import max_row_per_key
from tracklake.schemas import FEATURES
from tracklake.sources.catalog import read_source, read_tracks_and_features
from tracklake.sources.scratch import materialize


def group_recordings(tracks: DataFrame) -> DataFrame:
    """Return each track id with the minimum id and size of its connected component, linking ids by matching names.

    Ids that share a name are linked to their minimum id rather than pairwise, so a common name adds only
    one edge per id.
    """
    raw_names = distinct_track_names(tracks)
    names = materialize(
        normalise_names(raw_names).withColumnRenamed("track_id", "node")
    )
    min_ids = names.groupBy(*NAME).agg(F.min("node").alias("neighbour"))
    components = connected_components(lookup_join(names, min_ids, NAME)).toDF(
        "track_id", "recording_id"
    )

    sizes = components.groupBy("recording_id").agg(
        (F.count("*") + 1).alias("group_size")
    )
    roots = exclude_matching_tracks(track_ids(raw_names), components).withColumn(
        "recording_id", F.col("track_id")
    )
    recordings = lookup_join(
        components.unionByName(roots), sizes, "recording_id", "left"
    ).fillna(1, "group_size")
    return recordings.select("track_id", "recording_id", "group_size")


def fill_features_from_recordings(tracks: DataFrame, features: DataFrame) -> DataFrame:
    """For each listed track without features, return the latest feature row of any other id of the same recording.

    ``donor_id`` is the source track id. Ties on load time are broken by highest id, then highest feature values.
    """
    recordings = materialize(
        group_recordings(tracks).filter(F.col("group_size") > 1).drop("group_size")
    )
    candidates = lookup_join(features, recordings, "track_id").withColumnRenamed(
        "track_id", "donor_id"
    )
    donors = max_row_per_key(
        candidates, ["recording_id"], ["loaded_at", "donor_id", *FEATURES]
    )
    imputed = lookup_join(
        exclude_matching_tracks(recordings, features),
        materialize(donors),
        "recording_id",
    )
    return imputed.select(
        "track_id", "recording_id", "donor_id", *FEATURES, "loaded_at"
    )


def rank_collaborators(tracks: DataFrame, iterations: int = 20) -> DataFrame:
    """Compute PageRank for every artist who shares a credit. The self-join is tiled to handle very long credits."""
    credits = (
        tracks.select("artists_name")
        .distinct()
        .withColumn("artists", split_artists(F.col("artists_name")))
    )
    credit_hash = F.unhex(F.md5("artists_name")).alias("credit")
    artists = credits.select(
        credit_hash, F.size("artists").alias("size"), F.explode("artists").alias("node")
    )
    pairs = tiled_join(
        artists,
        artists.withColumnRenamed("node", "neighbour"),
        ["credit"],
        "neighbour",
        "size",
    )
    edges = pairs.filter("node != neighbour").select("node", "neighbour").distinct()
    return page_rank(edges, iterations).toDF("artist_name", "collaborators", "score")


def recording_identity_groups(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Group the track ids that refer to the same recording across re-releases and title changes."""
    return group_recordings(read_source(spark, sf_dir, "top_tracks"))


def recording_shared_features(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return the missing features that can be filled from a re-release without a lookup."""
    return fill_features_from_recordings(*read_tracks_and_features(spark, sf_dir))


def artist_collaboration_rank(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Compute each artist's centrality in the collaboration graph."""
    return rank_collaborators(read_source(spark, sf_dir, "top_tracks"))
