"""Find listeners with similar track sets using MinHash LSH, then verify the candidates exactly.

A self-join on track ID would pair up every listener of a popular track. With LSH banding, two listeners
become candidates only if all MinHash values in a band match, so one shared popular track is not enough.
Identical track sets are deduplicated before the search and expanded to listener pairs only in the result.
"""

import math

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tracklake.operators.joins import (
    TILE_ROWS,
    lookup_join,
    assign_tile,
    repartition_by_keys,
    tiled_join,
)
from tracklake.operators.lists import listener_tracks
from tracklake.sources.catalog import read_source
from tracklake.sources.scratch import materialize

# Expected similarity between unrelated listeners due to popular tracks alone.
BASELINE_SIMILARITY = 0.05


def choose_bands(num_sets: int, threshold: float, miss_rate: float) -> tuple[int, int]:
    """Return the number of LSH bands and the number of hashes per band.

    Band size grows with the number of sets, so each set collides with about one unrelated set per band. The
    band count keeps the false negative rate for a pair exactly at the threshold at or below ``miss_rate``.
    """
    band_size = max(
        3, math.ceil(math.log(max(num_sets, 1)) / -math.log(BASELINE_SIMILARITY))
    )
    num_bands = (
        1
        if threshold >= 1
        else math.ceil(math.log(miss_rate) / math.log1p(-(threshold**band_size)))
    )
    return num_bands, band_size


def _group_identical_sets(listener_tracks_df: DataFrame) -> DataFrame:
    """Return each listener's track count, plus the minimum ID and count of listeners with the same track set."""
    set_hashes = [F.bit_xor(F.xxhash64(F.lit(seed), "track_id")) for seed in range(2)]
    fingerprints = materialize(
        listener_tracks_df.groupBy("listener_id").agg(
            F.count("*").alias("tracks"), F.struct(*set_hashes).alias("fingerprint")
        )
    )
    sets = fingerprints.groupBy("fingerprint").agg(
        F.min("listener_id").alias("set_id"), F.count("*").alias("members")
    )
    return materialize(
        lookup_join(fingerprints, sets, "fingerprint").drop("fingerprint")
    )


def _add_column_suffix(df: DataFrame, suffix: str) -> DataFrame:
    return df.withColumnsRenamed(
        {name: f"{name}_{suffix}" for name in ("set_id", "tracks", "members")}
    )


def _elementwise_min(first: Column, second: Column) -> Column:
    return F.zip_with(first, second, lambda a, b: F.least(a, b))


def _compute_minhash_signatures(
    set_tracks: DataFrame, num_hashes: int, tile_rows: int
) -> DataFrame:
    """Compute each set's MinHash ``signature``. Large sets are hashed in tiles and the partial signatures merged."""
    multipliers, offsets = (
        np.random.default_rng(0).integers(0, 2**63, (2, num_hashes)) | 1
    )

    @F.arrow_udf("array<long>")
    def compute_minhash(tiles: pa.Array) -> pa.Array:
        signatures = [
            (tile.values.to_numpy()[:, None] * multipliers + offsets).min(axis=0)
            for tile in tiles
        ]
        return pa.array(signatures, pa.list_(pa.int64()))

    set_columns = ["set_id", "tracks", "members"]
    tile = assign_tile(F.col("track_id"), F.col("tracks"), tile_rows)
    tiled = repartition_by_keys(set_tracks.withColumn("tile", tile), ["set_id", "tile"])
    tiles = tiled.groupBy(*set_columns, "tile").agg(
        F.collect_list(F.xxhash64("track_id")).alias("hashes")
    )
    partials = (
        tiles.withColumn("part", compute_minhash("hashes"))
        .groupBy(set_columns)
        .agg(F.collect_list("part").alias("parts"))
    )
    merged = F.reduce(
        F.slice("parts", 2, F.size("parts")), F.col("parts")[0], _elementwise_min
    )
    return partials.select(*set_columns, merged.alias("signature"))


def _find_candidate_pairs(
    set_tracks: DataFrame,
    num_sets: int,
    threshold: float,
    miss_rate: float,
    tile_rows: int,
) -> DataFrame:
    """Return pairs of sets that share an LSH bucket and whose size ratio meets the threshold."""
    num_bands, band_size = choose_bands(num_sets, threshold, miss_rate)
    band = F.explode(F.sequence(F.lit(0), F.lit(num_bands - 1)))
    bucket = F.xxhash64(
        "band", F.slice("signature", F.col("band") * band_size + 1, band_size)
    ).alias("bucket")
    signatures = _compute_minhash_signatures(
        set_tracks, num_bands * band_size, tile_rows
    )
    bucketed = materialize(
        signatures.withColumn("band", band).select(
            "set_id", "tracks", "members", bucket
        )
    )
    bucket_sizes = (
        bucketed.groupBy("bucket")
        .agg(F.count("*").alias("size"))
        .filter(F.col("size") > 1)
    )
    collisions = lookup_join(bucketed, bucket_sizes, "bucket")
    return (
        tiled_join(
            _add_column_suffix(collisions, "a"),
            _add_column_suffix(collisions, "b"),
            ["bucket"],
            "set_id_b",
            "size",
            tile_rows,
        )
        .filter(F.col("set_id_a") < F.col("set_id_b"))
        .filter(
            F.least("tracks_a", "tracks_b") / F.greatest("tracks_a", "tracks_b")
            >= threshold
        )
        .drop("bucket")
        .distinct()
    )


def _count_shared_tracks(
    candidates: DataFrame, set_tracks: DataFrame, tile_rows: int
) -> DataFrame:
    tracks_a = set_tracks.select("set_id", "tracks", "track_id").toDF(
        "set_id_a", "size", "track_id"
    )
    candidates_with_size = candidates.withColumn("size", F.col("tracks_a"))
    candidate_tracks = tiled_join(
        candidates_with_size, tracks_a, ["set_id_a"], "track_id", "size", tile_rows
    )
    shared_tracks = candidate_tracks.join(
        _add_column_suffix(set_tracks, "b"), ["set_id_b", "track_id"], "left_semi"
    )
    return shared_tracks.groupBy(candidates.columns).agg(
        F.count("*").alias("shared_tracks")
    )


def find_similar_listeners(
    tracks: DataFrame,
    threshold: float = 0.5,
    miss_rate: float = 0.01,
    tile_rows: int = TILE_ROWS,
) -> DataFrame:
    """Return listener pairs whose track sets have a Jaccard ``similarity`` of at least ``threshold``.

    All returned values are exact. A pair of non-identical sets is missed with probability at most ``miss_rate``.
    """
    listener_tracks_df = materialize(listener_tracks(tracks))
    members = _group_identical_sets(listener_tracks_df)
    sets = members.filter(F.col("listener_id") == F.col("set_id")).drop("listener_id")
    set_tracks = materialize(
        lookup_join(
            listener_tracks_df.withColumnRenamed("listener_id", "set_id"),
            sets,
            "set_id",
        )
    )
    cross_set_pairs = _count_shared_tracks(
        _find_candidate_pairs(
            set_tracks, sets.count(), threshold, miss_rate, tile_rows
        ),
        set_tracks,
        tile_rows,
    )
    pair_columns = [
        F.col(name).alias(f"{name}_{suffix}")
        for name in sets.columns
        for suffix in "ab"
    ]
    same_set_pairs = sets.filter(F.col("members") > 1).select(
        *pair_columns, F.col("tracks").alias("shared_tracks")
    )

    similarity = F.col("shared_tracks") / (
        F.col("tracks_a") + F.col("tracks_b") - F.col("shared_tracks")
    )
    pairs = (
        cross_set_pairs.unionByName(same_set_pairs)
        .withColumn("similarity", similarity)
        .filter(F.col("similarity") >= threshold)
    )
    for suffix in "ab":
        listeners = _add_column_suffix(
            members.drop("tracks"), suffix
        ).withColumnRenamed("listener_id", suffix)
        pairs = tiled_join(
            pairs,
            listeners,
            [f"set_id_{suffix}"],
            suffix,
            f"members_{suffix}",
            tile_rows,
        )
    return pairs.filter(
        (F.col("set_id_a") != F.col("set_id_b")) | (F.col("a") < F.col("b"))
    ).select(
        F.least("a", "b").alias("listener_a"),
        F.greatest("a", "b").alias("listener_b"),
        "shared_tracks",
        "similarity",
    )


def approx_similar_listeners(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return listener pairs whose track sets have a Jaccard similarity of at least 0.5."""
    return find_similar_listeners(read_source(spark, sf_dir, "top_tracks"))
