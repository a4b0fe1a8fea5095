"""Graph algorithms implemented as joins and aggregations over an edge list. Node degree may be unbounded."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tracklake.operators.joins import explode_tiles, lookup_join, assign_tile
from tracklake.sources.scratch import materialize

# Split each node's edges into slices of about this size to distribute high-degree nodes across tasks.
EDGES_PER_SLICE = 100_000
CHECKPOINT_INTERVAL = 5


def symmetrise_edges(edges: DataFrame) -> DataFrame:
    """Return every ``(node, neighbour)`` edge and its reverse."""
    forward = F.struct("node", "neighbour")
    backward = F.struct(
        F.col("neighbour").alias("node"), F.col("node").alias("neighbour")
    )
    return edges.select(F.inline(F.array(forward, backward)))


def _min_neighbours(edges: DataFrame) -> DataFrame:
    return edges.groupBy("node").agg(F.least("node", F.min("neighbour")).alias("least"))


def _large_star(edges: DataFrame) -> DataFrame:
    """Connect each node's larger neighbours to the minimum of the node and its neighbours."""
    symmetric = symmetrise_edges(edges)
    to_larger = symmetric.filter(F.col("neighbour") > F.col("node"))
    return (
        lookup_join(to_larger, _min_neighbours(symmetric), "node")
        .select("neighbour", "least")
        .toDF("node", "neighbour")
    )


def _small_star(edges: DataFrame) -> DataFrame:
    """Connect each node and its smaller neighbours to the minimum among them."""
    source_node = F.when(F.col("neighbour") == F.col("least"), F.col("node")).otherwise(
        F.col("neighbour")
    )
    return (
        lookup_join(edges, _min_neighbours(edges), "node")
        .select(source_node, "least")
        .toDF("node", "neighbour")
    )


def _is_star_forest(edges: DataFrame) -> bool:
    """Return whether every node with a smaller neighbour has exactly one edge."""
    has_smaller = F.bool_or(F.col("neighbour") < F.col("node"))
    node_flags = (
        symmetrise_edges(edges)
        .groupBy("node")
        .agg((has_smaller & (F.count("*") > 1)).alias("tangled"))
    )
    return node_flags.filter("tangled").isEmpty()


def connected_components(edges: DataFrame) -> DataFrame:
    """Return ``(node, component)`` for every node except each component's minimum, which is the component id.

    Alternates large-star and small-star steps (Kiveris et al., SoCC 2014). Each step shortens paths by a
    constant factor and never increases the number of edges.
    """
    oriented = edges.select(
        F.greatest("node", "neighbour"), F.least("node", "neighbour")
    ).toDF("node", "neighbour")
    edges = materialize(oriented.filter(F.col("node") != F.col("neighbour")).distinct())
    while not _is_star_forest(edges):
        edges = materialize(_small_star(materialize(_large_star(edges))).distinct())
    return edges.withColumnRenamed("neighbour", "component")


def page_rank(
    edges: DataFrame,
    steps: int = 20,
    damping: float = 0.85,
    edges_per_slice: int = EDGES_PER_SLICE,
) -> DataFrame:
    """Run PageRank for ``steps`` iterations and return ``(node, degree, score)``.

    ``edges`` must contain each edge once in each direction.
    """
    edges = materialize(edges)
    degrees = materialize(edges.groupBy("node").agg(F.count("*").alias("degree")))
    num_nodes = max(degrees.count(), 1)
    degree = F.col("degree")
    edge_slice = assign_tile(F.col("neighbour"), degree, edges_per_slice).alias("slice")
    all_slices = explode_tiles(degree, edges_per_slice).alias("slice")
    sliced_edges = materialize(
        lookup_join(edges, degrees, "node").select("node", edge_slice, "neighbour")
    )

    scores = degrees.withColumn("score", F.lit(1 / num_nodes))
    for step in range(1, steps + 1):
        scores = (
            scores.select("node", all_slices, (F.col("score") / degree).alias("share"))
            .join(sliced_edges, ["node", "slice"])
            .groupBy(F.col("neighbour").alias("node"))
            .agg(
                F.count("*").alias("degree"),
                ((1 - damping) / num_nodes + damping * F.sum("share")).alias("score"),
            )
        )
        if step % CHECKPOINT_INTERVAL == 0 and step < steps:
            scores = materialize(scores)
    return scores
