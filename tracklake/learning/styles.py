"""Cluster tracks into styles using k-means on their audio feature vectors."""

from pyspark.ml.clustering import KMeans
from pyspark.ml.functions import array_to_vector
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tracklake.operators.features import build_feature_vectors
from tracklake.schemas import UNIT_FEATURES
from tracklake.sources.catalog import read_source
from tracklake.sources.scratch import materialize


def _assign_clusters(vectors: DataFrame, k: int, seed: int) -> DataFrame:
    # Spark's k-means fails with fewer than two distinct points.
    if not vectors.agg(F.min("vector") < F.max("vector")).first()[0]:
        return vectors.withColumn("cluster", F.lit(0))
    points = vectors.withColumn("features", array_to_vector("vector"))
    return (
        KMeans(k=k, predictionCol="cluster", maxIter=50, tol=1e-3, seed=seed)
        .fit(points)
        .transform(points)
    )


def cluster_tracks(features: DataFrame, k: int = 8, seed: int = 0) -> DataFrame:
    """Return each track's ``cluster``, the cluster size, and the track's Euclidean distance from the centroid."""
    assignments = _assign_clusters(
        materialize(build_feature_vectors(features)), k, seed
    )
    dimensions = range(len(UNIT_FEATURES))
    centroid = F.array(*(F.avg(F.col("vector")[index]) for index in dimensions))
    cluster_stats = assignments.groupBy("cluster").agg(
        F.count("*").alias("cluster_size"), centroid.alias("mean")
    )
    distance = F.sqrt(
        sum(
            (F.col("vector")[index] - F.col("mean")[index]) ** 2 for index in dimensions
        )
    )
    with_stats = assignments.join(F.broadcast(cluster_stats), "cluster")
    return with_stats.select(
        "track_id", "cluster", "cluster_size", distance.alias("distance")
    )


def sound_clusters(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Assign each track to one of eight clusters based on its audio features."""
    return cluster_tracks(read_source(spark, sf_dir, "audio_features"))
