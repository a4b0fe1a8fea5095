"""Approximate nearest-neighbour search over audio features, without an all-pairs comparison.

Tracks are sorted along several Z-order curves, each with a different random rotation and shift, and each
track is compared with a few hundred adjacent tracks per curve (based on Yao, Li and Kumar, ICDE 2010).
Sorting avoids partition skew, even in dense regions or when many tracks have identical feature vectors.
"""

from collections.abc import Iterator
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tracklake.operators.features import build_feature_vectors
from tracklake.operators.joins import repartition_by_keys
from tracklake.operators.ranking import add_row_index, top_k
from tracklake.sources.catalog import read_source
from tracklake.sources.scratch import materialize

ZERO_TOLERANCE = 1e-9

# A task searches one curve segment (``stretch``) of this many blocks at a time, with one block of overlap on each side.
BLOCKS_PER_SEGMENT = 16

_POSITIONS_SCHEMA = (
    "curve int, coarse long, fine long, track_id string, vector array<double>"
)
_NEIGHBOURS_SCHEMA = "track_id string, neighbour_id string, distance double"


def as_matrix(vectors: pa.ListArray) -> np.ndarray:
    """Convert a non-empty column of equal-length vectors to a matrix with one row per vector."""
    return vectors.flatten().to_numpy().reshape(len(vectors), -1)


def compute_z_order(points: np.ndarray, curve: int) -> tuple[np.ndarray, np.ndarray]:
    """Compute one curve's Z-order keys for points in the unit cube, as high (coarse) and low (fine) 63-bit words."""
    dimensions = points.shape[1]
    rng = np.random.default_rng(curve)
    rotation, _ = np.linalg.qr(rng.normal(size=(dimensions, dimensions)))
    # Dividing by half the cube's diagonal keeps the rotated points within distance 1 of the centre.
    rotated = (points - 0.5) @ rotation / (np.sqrt(dimensions) / 2)
    bits = 63 // dimensions
    cells = ((rotated + 1 + rng.random(dimensions)) / 3 * 4.0**bits).astype(np.int64)
    bit_offsets = np.arange(dimensions)

    def interleave_bits(values: np.ndarray) -> np.ndarray:
        return sum(
            (((values >> bit) & 1) << (bit * dimensions + bit_offsets)).sum(axis=1)
            for bit in range(bits)
        )

    return interleave_bits(cells >> bits), interleave_bits(cells)


def _compute_curve_positions(
    batches: Iterator[pa.RecordBatch], curves: int
) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        points = as_matrix(batch["vector"])
        for curve in range(curves):
            sort_keys = [
                np.full(len(points), curve, np.int32),
                *compute_z_order(points, curve),
            ]
            columns = [*sort_keys, batch["track_id"], batch["vector"]]
            yield pa.record_batch(
                columns, names=["curve", "coarse", "fine", "track_id", "vector"]
            )


def _find_nearest_in_segment(segment: pa.Table, k: int, block: int) -> pa.Table:
    """Find up to ``k`` neighbours for each track the segment owns, searching its block and both adjacent blocks."""
    segment = segment.sort_by("place")
    points = as_matrix(segment["vector"].combine_chunks())
    ids = segment["track_id"]
    block_ids = segment["place"].to_numpy() // block
    pairs = [np.zeros((2, 0), np.int64)]
    for block_id in np.unique(block_ids[segment["owned"].to_numpy()]):
        query_idx = np.flatnonzero(block_ids == block_id)
        candidate_idx = np.flatnonzero(abs(block_ids - block_id) <= 1)
        num_neighbours = min(k, len(candidate_idx) - 1)
        centred = points[candidate_idx] - points[query_idx[0]]
        # Squared distances minus a per-row constant, which does not affect the ranking within a row.
        scores = (centred**2).sum(axis=1) - 2 * centred[
            query_idx - candidate_idx[0]
        ] @ centred.T
        scores[query_idx - query_idx[0], query_idx - candidate_idx[0]] = np.inf
        pairs.append(
            [
                query_idx.repeat(num_neighbours),
                candidate_idx[
                    np.argpartition(scores, num_neighbours, axis=1)[:, :num_neighbours]
                ].ravel(),
            ]
        )
    track_idx, neighbour_idx = np.hstack(pairs)
    distances = np.linalg.norm(points[track_idx] - points[neighbour_idx], axis=1)
    return pa.table(
        {
            "track_id": ids.take(track_idx),
            "neighbour_id": ids.take(neighbour_idx),
            "distance": distances,
        }
    )


def find_nearest_tracks(
    vectors: DataFrame,
    k: int = 5,
    curves: int = 6,
    block: int = 256,
    blocks_per_stretch: int = BLOCKS_PER_SEGMENT,
) -> DataFrame:
    """Return up to ``k`` approximate nearest neighbours per track, with exact distances. More curves improve recall.

    Blocks are assigned by global position on each curve, so the result is independent of partitioning and batching.
    """

    def search_segment(segment: pa.Table) -> pa.Table:
        return _find_nearest_in_segment(segment, k, block)

    positions = materialize(
        vectors.mapInArrow(
            partial(_compute_curve_positions, curves=curves), _POSITIONS_SCHEMA
        )
    )
    owner_segment, *adjacent_segments = (
        F.floor((F.col("place") + offset) / (block * blocks_per_stretch))
        for offset in (0, -block, block)
    )
    segments = (
        add_row_index(positions, ["curve", "coarse", "fine", "track_id"], "place")
        .withColumn(
            "stretch",
            F.explode(F.array_distinct(F.array(owner_segment, *adjacent_segments))),
        )
        .select(
            "curve",
            "stretch",
            "place",
            (F.col("stretch") == owner_segment).alias("owned"),
            "track_id",
            "vector",
        )
    )
    distance = F.min("distance")
    candidates = (
        repartition_by_keys(segments, ["curve", "stretch"])
        .groupBy("curve", "stretch")
        .applyInArrow(search_segment, _NEIGHBOURS_SCHEMA)
        .repartition("track_id")
        .groupBy("track_id", "neighbour_id")
        .agg(
            F.when(distance < ZERO_TOLERANCE, 0.0).otherwise(distance).alias("distance")
        )
    )
    nearest = top_k(candidates, ["track_id"], ["distance", "neighbour_id"], k)
    return nearest.select("track_id", "neighbour_id", "position", "distance")


def approx_sound_alike_tracks(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return each track's five approximate nearest neighbours by audio features."""
    return find_nearest_tracks(
        build_feature_vectors(read_source(spark, sf_dir, "audio_features"))
    )
