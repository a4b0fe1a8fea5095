"""Tests for graph and basket algorithms on worst-case inputs: long chains, hubs and very wide baskets."""

from random import Random

import pytest
from pyspark.sql import functions as F

from tests.building import frame, track, write_source
from tests.comparing import assert_matches_sql, assert_rows, rows_of
from tracklake.analytics import baskets, baskets_sql
from tracklake.analytics.networks import group_recordings
from tracklake.operators.graphs import symmetrise_edges, connected_components, page_rank
from tracklake.sources.catalog import read_source


def test_connected_components_handles_ordered_chains_shuffled_chains_and_hubs(spark):
    shuffled = Random(0).sample(range(1000, 1150), 150)
    edges = [(node, node + 1) for node in range(150)] + list(
        zip(shuffled, shuffled[1:])
    )
    edges += [(2999, node) for node in range(2000, 2500)] + [(5000, 5000), (1, 0)]
    expected = [(node, 0) for node in range(1, 151)] + [
        (node, 1000) for node in range(1001, 1150)
    ]
    expected += [(node, 2000) for node in (*range(2001, 2500), 2999)]
    assert_rows(
        connected_components(spark.createDataFrame(edges, "node long, neighbour long")),
        expected,
    )


def test_renamed_track_merges_groups_and_blank_titles_do_not_match(spark):
    titles = [
        ("c", "Café"),
        ("b", " CAFÉ"),
        ("b", "New  Name"),
        ("a", "new name"),
        ("x", " "),
        ("y", " "),
    ]
    rows = [
        track(track_id, track_name=title, artists_name="Al")
        for track_id, title in titles
    ]
    expected = [
        ("a", "a", 3),
        ("b", "a", 3),
        ("c", "a", 3),
        ("x", "x", 1),
        ("y", "y", 1),
    ]
    assert_rows(group_recordings(frame(spark, "top_tracks", rows)), expected)


@pytest.mark.usefixtures("without_broadcast")
def test_splitting_hub_edges_preserves_page_rank(spark):
    edge_pairs = [(0, node) for node in range(1, 40)] + [(1, 2), (50, 51)]
    edges = symmetrise_edges(
        spark.createDataFrame(edge_pairs, "node long, neighbour long")
    )
    sliced_ranks = page_rank(edges, steps=6, edges_per_slice=4)
    assert_rows(sliced_ranks, rows_of(page_rank(edges, steps=6)))
    assert sliced_ranks.agg(F.sum("score")).first()[0] == pytest.approx(1)


@pytest.mark.parametrize("wide_listeners", [1, 2, 5, 64, 70])
def test_cooccurrence_counts_are_exact_for_wide_baskets(
    spark, tmp_path, wide_listeners
):
    rng = Random(wide_listeners)
    sizes = [70] * wide_listeners + [6] * 60
    rows = [
        track(f"t{i}", listener_id=listener)
        for listener, size in enumerate(sizes)
        for i in rng.sample(range(80), size)
    ]
    rows += [
        track(f"twin {i}", listener_id=listener)
        for i in range(30)
        for listener in range(4)
    ]
    write_source(tmp_path, "top_tracks", rows)
    result_df = baskets.find_cooccurring_tracks(
        read_source(spark, str(tmp_path), "top_tracks"), wide_basket=40, hit_audience=8
    )
    assert_matches_sql(result_df, baskets_sql.TRACKS_LISTED_TOGETHER, str(tmp_path))


def test_itemset_size_is_capped_for_identical_large_baskets(spark):
    rows = [
        track(f"t{i}", listener_id=listener) for listener in range(5) for i in range(30)
    ]
    counts_by_size = (
        baskets.find_frequent_itemsets(frame(spark, "top_tracks", rows))
        .groupBy("set_size")
        .count()
    )
    assert_rows(counts_by_size, [(2, 435), (3, 4060), (4, 27405)])


def test_itemset_with_exactly_two_percent_support_is_frequent(spark):
    listeners_by_track = {
        "a": range(7),
        "b": range(7),
        "c": range(6),
        "filler": range(7, 350),
    }
    rows = [
        track(track_id, listener_id=listener)
        for track_id, listeners in listeners_by_track.items()
        for listener in listeners
    ]
    assert_rows(
        baskets.find_frequent_itemsets(frame(spark, "top_tracks", rows)),
        [(["a", "b"], 2, 7, 0.02)],
    )
