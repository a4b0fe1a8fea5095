"""Taste community detection by label propagation on the bipartite listener-track graph.

Every listener starts in a singleton community. In each iteration, a track votes for the community that is most
over-represented among its listeners, and a listener joins the community with the highest weighted vote from their
tracks. A popular track's listeners resemble the overall population, so its vote has almost no weight and does not
merge communities. The number of communities is inferred from the data.
"""

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tracklake.operators.joins import (
    HOT_KEY_ROWS,
    MAX_HOT_KEYS,
    explode_tiles,
    lookup_join,
    assign_tile,
    repartition_by_keys,
)
from tracklake.operators.lists import listener_tracks
from tracklake.operators.ranking import max_row_per_key
from tracklake.sources.catalog import read_source
from tracklake.sources.scratch import cached, materialize

# Damping factor for a listener's own contribution to their tracks' votes. At 1, few listeners would ever
# change community; at 0, two listeners could swap labels indefinitely.
OWN_ECHO = 0.2
MAX_STEPS = 1000


class ConvergenceError(RuntimeError):
    """Raised when modularity is still increasing at the iteration limit."""


def _build_edges(pairs: DataFrame) -> DataFrame:
    """Add the listener degree (``links``) and track degree (``audience``) to each listener-track pair."""
    for node_col, degree_col in (("listener_id", "links"), ("track_id", "audience")):
        pairs = materialize(
            lookup_join(
                pairs,
                pairs.groupBy(node_col).agg(F.count("*").alias(degree_col)),
                node_col,
            )
        )
    return pairs


def _partition_edges(
    edges: DataFrame, node_col: str, degree_col: str, other: str, *extra_cols: str
) -> DataFrame:
    """Partition edges by ``node_col``, salting high-degree nodes across several slices."""
    salt = assign_tile(F.col(other), F.col(degree_col), HOT_KEY_ROWS).alias("slice")
    return repartition_by_keys(
        edges.select(node_col, salt, other, *extra_cols), [node_col, "slice"]
    ).sortWithinPartitions(node_col, "slice")


def _join_to_edges(
    labels: DataFrame, edges: DataFrame, node_col: str, degree_col: str
) -> DataFrame:
    """Join node labels to pre-partitioned edges. Only the labels are shuffled, replicated once per slice."""
    return edges.join(
        labels.withColumn("slice", explode_tiles(F.col(degree_col), HOT_KEY_ROWS)),
        [node_col, "slice"],
    )


def _find_hubs(edges: DataFrame, node_col: str, degree_col: str) -> list:
    """Return the ids of nodes with too many edges for a single task."""
    hubs = (
        edges.filter(F.col(degree_col) > HOT_KEY_ROWS)
        .select(node_col, degree_col)
        .distinct()
    )
    return [
        row[node_col] for row in hubs.orderBy(F.desc(degree_col)).take(MAX_HOT_KEYS)
    ]


def _aggregate_per_node(
    offers: DataFrame,
    node_col: str,
    hubs: list,
    agg_fn: Callable[[DataFrame], DataFrame],
) -> DataFrame:
    """Apply ``agg_fn`` to sum each node's votes by community and select one, using one shuffle for both steps.

    To avoid skew, votes for ``hubs`` are pre-aggregated map-side instead, which costs one shuffle per step.
    """
    is_hub = F.col(node_col).isin(hubs).eqNullSafe(True) if hubs else F.lit(False)
    non_hub_result = agg_fn(offers.filter(~is_hub).repartition(node_col))
    return (
        non_hub_result.union(agg_fn(offers.filter(is_hub))) if hubs else non_hub_result
    )


def _compute_track_votes(
    by_listener: DataFrame, members: DataFrame, num_edges: int, hub_tracks: list
) -> DataFrame:
    """Return the community each track votes for (``offered``) and its ``excess`` share of the track's ``audience``."""

    def select_most_over_represented(labelled_edges: DataFrame) -> DataFrame:
        counts = labelled_edges.groupBy(
            "track_id", "audience", F.col("community").alias("offered"), "volume"
        ).count()
        excess = (
            F.col("count") / F.col("audience") - F.col("volume") / num_edges
        ).alias("excess")
        order = [excess, F.xxhash64("offered").alias("draw"), "offered"]
        return max_row_per_key(counts, ["track_id", "audience"], order).drop("draw")

    volumes = members.groupBy("community").agg(F.sum("links").alias("volume"))
    labelled_edges = _join_to_edges(
        lookup_join(members, volumes, "community"), by_listener, "listener_id", "links"
    )
    return _aggregate_per_node(
        labelled_edges, "track_id", hub_tracks, select_most_over_represented
    )


def _select_best_community(offers: DataFrame) -> DataFrame:
    vote_totals = offers.groupBy("listener_id", "offered").agg(
        F.sum("excess").alias("support"),
        F.sum(1 / F.col("audience")).alias("echo"),
        F.max("links").alias("own"),
    )
    is_current = F.col("own").isNotNull()
    self_vote_penalty = F.when(is_current, (1 - OWN_ECHO) * F.col("echo")).otherwise(0)
    # Floating-point sums vary slightly between runs; round them to keep tie-breaking deterministic.
    best = F.max(
        F.struct(
            F.round(F.col("support") - self_vote_penalty, 9),
            F.xxhash64("offered"),
            "offered",
        )
    )
    return vote_totals.groupBy("listener_id").agg(
        F.max("own").alias("links"), best["offered"].alias("community")
    )


def _reassign_listeners(
    by_track: DataFrame, members: DataFrame, votes: DataFrame, hub_listeners: list
) -> DataFrame:
    """Assign each listener to the community with the highest weighted vote."""
    # Include the listener's current community as a zero-weight candidate, identified by a non-null ``links``.
    memberships = members.select(
        "listener_id", "links", F.col("community").alias("offered")
    )
    candidates = _join_to_edges(votes, by_track, "track_id", "audience").unionByName(
        memberships, allowMissingColumns=True
    )
    return _aggregate_per_node(
        candidates, "listener_id", hub_listeners, _select_best_community
    )


def assign_listener_communities(
    pairs: DataFrame, max_steps: int = MAX_STEPS
) -> DataFrame:
    """Return each listener's degree (``links``) and ``community`` label, given materialized distinct pairs.

    Propagation continues while it increases modularity, the share of intra-community edges above that expected by
    chance. Raises :class:`ConvergenceError` if modularity is still increasing after ``max_steps``.
    """
    # Single-listener tracks do not connect listeners. Hashing the ids reduces shuffle size in every iteration.
    edges = (
        _build_edges(pairs)
        .filter(F.col("audience") > 1)
        .withColumn("track_id", F.xxhash64("track_id"))
    )
    singletons = pairs.groupBy("listener_id").agg(
        F.count("*").alias("links"), F.col("listener_id").alias("community")
    )
    members = materialize(singletons)
    num_edges = pairs.count()
    hub_tracks = _find_hubs(edges, "track_id", "audience")
    hub_listeners = _find_hubs(edges, "listener_id", "links")
    best_members, best_modularity = members, -1.0
    with (
        cached(
            _partition_edges(edges, "listener_id", "links", "track_id", "audience")
        ) as by_listener,
        cached(
            _partition_edges(edges, "track_id", "audience", "listener_id")
        ) as by_track,
    ):
        for _ in range(max_steps + 1):
            with cached(
                _compute_track_votes(by_listener, members, num_edges, hub_tracks)
            ) as votes:
                modularity = (
                    votes.agg(
                        F.round(
                            F.sum(F.col("audience") * F.col("excess") / num_edges), 9
                        )
                    ).first()[0]
                    or 0
                )
                if modularity <= best_modularity:
                    return best_members
                best_members, best_modularity = members, modularity
                members = materialize(
                    _reassign_listeners(by_track, members, votes, hub_listeners)
                )
    raise ConvergenceError(
        f"The modularity of the communities still rose after {max_steps} steps."
    )


def find_communities(tracks: DataFrame) -> DataFrame:
    """Return one row per listener and per track with its ``community``, identified by its smallest listener id.

    ``links`` counts a listener's tracks or a track's listeners, and ``inside_links`` counts those in the same
    community. A track is assigned to the community it votes for.
    """
    pairs = materialize(listener_tracks(tracks))
    members = assign_listener_communities(pairs)
    edges = _build_edges(pairs)
    hub_tracks = _find_hubs(edges, "track_id", "audience")
    by_listener = _partition_edges(
        edges, "listener_id", "links", "track_id", "audience"
    )
    votes = _compute_track_votes(
        by_listener, members, pairs.count(), hub_tracks
    ).select("track_id", "offered")
    labelled = lookup_join(
        materialize(lookup_join(pairs, votes, "track_id")),
        members.drop("links"),
        "listener_id",
    )

    counts = [
        F.count("*").alias("links"),
        F.count_if(F.col("community") == F.col("offered")).alias("inside_links"),
    ]
    by_listener = labelled.groupBy(
        F.lit("listener").alias("kind"),
        "listener_id",
        F.col("community").alias("label"),
    )
    by_track = labelled.groupBy(
        F.lit("track").alias("kind"), "track_id", F.col("offered").alias("label")
    )
    nodes = materialize(
        by_listener.agg(*counts).unionByName(
            by_track.agg(*counts), allowMissingColumns=True
        )
    )
    communities = members.groupBy(F.col("community").alias("label")).agg(
        F.min("listener_id").alias("community"),
        F.count("*").alias("community_listeners"),
    )
    return lookup_join(nodes, communities, "label").select(
        "kind",
        "listener_id",
        "track_id",
        "community",
        "community_listeners",
        "links",
        "inside_links",
    )


def taste_communities(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Assign all listeners and tracks to taste communities."""
    return find_communities(read_source(spark, sf_dir, "top_tracks"))
