"""Tests for write size, shuffle volume and data volume per task. All ids and rows are synthetic."""

from contextlib import ExitStack
from datetime import timedelta
from hashlib import sha1
from pathlib import Path

import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F

from tests.building import T1, T2, frame, item, make_list_response, settings, track
from tests.comparing import (
    assert_rows,
    rows_of,
    shuffle_keys,
    shuffle_sizes,
    written_plans,
)
from tracklake.learning import communities, linear
from tracklake.operators import joins, profiles
from tracklake.plans import daily, erasure, ingest
from tracklake.sources import scratch
from tracklake.sources.lake import Lake
from tracklake.sources.tables import Table


@pytest.fixture
def early_hot_keys(monkeypatch):
    """Treat every key with more than ten rows as a hot key."""
    monkeypatch.setattr(joins, "HOT_KEY_ROWS", 10)
    monkeypatch.setattr(joins, "HOT_KEY_SAMPLE", 1.0)


def make_skewed_tracks() -> list[dict]:
    times = (T1, T2, None)
    names = ("hit", "b", None, "a")
    rows = [
        track(name, time, listener, popularity=listener)
        for time in times
        for listener in (1, 2)
        for name in names
    ]
    return rows + rows[:3] + [track("hit")] * 30


def make_sample_features() -> list[dict]:
    return [
        {"track_id": name, "energy": energy}
        for name, energy in [("hit", 0.25), ("hit", 0.5), ("a", None)]
    ]


def read_track_ids_by_file(directory: str) -> list[list[str]]:
    """Return the non-null track ids of each Parquet file under a directory, in stored order."""
    paths = Path(directory).rglob("*.parquet")
    return [
        pq.ParquetFile(path).read(["track_id"])["track_id"].drop_null().to_pylist()
        for path in paths
    ]


def test_table_dictionary_encodes_large_catalog_ids(spark, tmp_path):
    ids = [sha1(str(i).encode()).hexdigest() for i in range(30_000)]
    df = frame(
        spark,
        "top_tracks",
        [track(track_id) for _ in range(4) for track_id in ids for _ in range(2)],
    )
    Table(spark, tmp_path, df.schema).replace(df.coalesce(1))
    data_files = tmp_path.rglob("*.parquet")
    assert (
        0 < sum(file.stat().st_size for file in data_files) < 1.5 * sum(map(len, ids))
    )


@pytest.mark.usefixtures("without_broadcast")
def test_snapshot_profile_shuffles_tracks_once(spark):
    tables = frame(spark, "top_tracks", make_skewed_tracks()), frame(
        spark, "audio_features", make_sample_features()
    )
    with written_plans() as plans:
        scratch.materialize(profiles.profile_by_snapshot(*tables))
    assert shuffle_keys(plans) == [
        ["loaded_at"],
        ["track_id", "salt"],
        ["track_id", "salt"],
        ["track_id"],
    ]


def test_small_scans_restores_session_config(spark):
    original = spark.conf.get(conf_key := "spark.sql.files.maxPartitionBytes")
    with scratch.small_scans(spark):
        with scratch.small_scans(spark):
            pass
        assert spark.conf.get(conf_key) == str(scratch.TASK_BYTES)
    assert spark.conf.get(conf_key) == original


def test_append_sorts_each_file_by_track_id(spark, lake):
    lake.top_tracks.append(frame(spark, "top_tracks", make_skewed_tracks()))
    ids_by_file = read_track_ids_by_file(lake.top_tracks.path)
    assert len(ids_by_file) == 3 and ids_by_file == list(map(sorted, ids_by_file))


@pytest.mark.parametrize(
    "profile",
    [profiles.profile_by_list, profiles.rolling_profile, profiles.profile_by_week],
)
@pytest.mark.usefixtures("early_hot_keys")
def test_profiles_repartition_by_listener_before_aggregating(spark, profile):
    tables = frame(spark, "top_tracks", make_skewed_tracks()), frame(
        spark, "audio_features", make_sample_features()
    )
    tracks, features = map(scratch.materialize, tables)
    expected = rows_of(profile(tracks, features))
    with settings(
        spark, {"spark.sql.autoBroadcastJoinThreshold": "-1"}
    ), written_plans() as plans:
        assert_rows(profile(tracks, features), expected)
    assert shuffle_keys(plans)[1:3] == [["listener_id", "salt"], ["track_id", "salt"]]


def test_erasure_keeps_tracks_and_models_zstd_compressed(spark, lake):
    lake.top_tracks.append(frame(spark, "top_tracks", make_skewed_tracks()))
    erasure.erase_listeners(
        lake, frame(spark, "top_tracks", [track("a", listener_id=2)])
    )
    for directory in (lake.top_tracks.path, lake.path("staging", "stg_top_tracks")):
        footers = [
            pq.read_metadata(path) for path in Path(directory).rglob("*.parquet")
        ]
        assert {
            footer.row_group(0).column(0).compression
            for footer in footers
            if footer.num_rows
        } == {"ZSTD"}


def test_training_parallelism_scales_with_input_size(spark, monkeypatch):
    partition_counts = []
    original_fit = linear.LogisticRegression.fit

    def spy_fit(estimator, training_df):
        partition_counts.append(
            training_df.select(F.spark_partition_id()).distinct().count()
        )
        return original_fit(estimator, training_df)

    monkeypatch.setattr(linear.LogisticRegression, "fit", spy_fit)
    monkeypatch.setattr(scratch, "TASK_BYTES", 4096)
    with settings(spark, {"spark.sql.files.openCostInBytes": "4096"}):
        for num_files in (
            file_counts := [
                spark.sparkContext.defaultParallelism * factor for factor in (1, 2)
            ]
        ):
            df = scratch.materialize(spark.range(0, 100 * num_files, 1, num_files))
            linear.fit_logistic(df, [F.col("id") % 10], F.col("id") % 2 == 0)
    assert partition_counts == file_counts


def test_replace_days_sorts_by_track_id_before_date_shuffle(spark, lake):
    with written_plans() as plans:
        lake.top_tracks.replace_days(frame(spark, "top_tracks", make_skewed_tracks()))
    assert (
        "Sort [track_id" in plans[0].partition("Exchange hashpartitioning(load_date")[2]
    )


def test_orchestrated_run_sorts_staging_table_by_track_id(spark, lake):
    responses = [
        make_list_response(i, [item(track_id, "Band") for track_id in "cab"])
        for i in (1, 2)
    ]
    daily.run_orchestrated(lake, frame(spark, "list_responses", responses), T2)
    assert [
        ids
        for ids in read_track_ids_by_file(lake.path("staging", "stg_top_tracks"))
        if ids
    ] == [list("aabbcc")]


def test_label_propagation_avoids_extra_shuffle_and_hub_handling_preserves_communities(
    spark, monkeypatch
):
    rows = [
        track(name, listener_id=i)
        for i in range(8)
        for name in ("hit", *"abc def".split()[i % 2])
    ]
    tracks = frame(
        spark, "top_tracks", rows + [track(name, listener_id=8) for name in "abcdxyz"]
    )
    with written_plans() as plans:
        expected = rows_of(communities.find_communities(tracks))
    assert ["listener_id", "offered"] not in shuffle_keys(plans)
    monkeypatch.setattr(communities, "HOT_KEY_ROWS", 5)
    assert_rows(communities.find_communities(tracks), expected)


def make_stable_tables(spark) -> list:
    """Return materialized tracks and features for 20 listeners whose top 10 tracks are unchanged for four weeks."""
    times = [T1 + timedelta(days=day) for day in range(28)]
    pairs = [
        (listener, f"t{listener + rank}")
        for listener in range(20)
        for rank in range(10)
    ]
    rows = [
        track(name, time, listener, popularity=time.day % 3 or None)
        for time in times
        for listener, name in pairs
    ]
    features = [{"track_id": f"t{i % 25}", "energy": i / 64} for i in range(40)]
    tables = frame(spark, "top_tracks", rows), frame(spark, "audio_features", features)
    return [scratch.materialize(table) for table in tables]


def test_rolling_profile_shuffles_track_totals_once_per_listener(spark):
    tracks, features = make_stable_tables(spark)
    expected = rows_of(profiles.rolling_profile(tracks, features))
    with settings(spark, {"spark.sql.autoBroadcastJoinThreshold": "-1"}), shuffle_sizes(
        spark
    ) as sizes:
        assert_rows(profiles.rolling_profile(tracks, features), expected)
    assert [row_count for row_count, _ in sizes if row_count > len(expected)] == [
        tracks.count()
    ]


def test_partial_broadcast_shuffles_only_non_broadcast_tracks(spark):
    tracks, features = make_stable_tables(spark)
    expected = rows_of(profiles.rolling_profile(tracks, features))
    with settings(
        spark, {"spark.sql.autoBroadcastJoinThreshold": "1000"}
    ), shuffle_sizes(spark) as sizes:
        assert not joins.fits_broadcast(profiles.feature_totals(features))
        assert_rows(profiles.rolling_profile(tracks, features), expected)
    assert max(row_count for row_count, _ in sizes) < tracks.count() / 2


@pytest.mark.parametrize(
    "profile",
    [profiles.profile_by_list, profiles.rolling_profile, profiles.profile_by_week],
)
@pytest.mark.usefixtures("early_hot_keys")
def test_partial_broadcast_preserves_profile_results(spark, profile):
    tables = frame(spark, "top_tracks", make_skewed_tracks()), frame(
        spark, "audio_features", make_sample_features()
    )
    tracks, features = map(scratch.materialize, tables)
    expected = rows_of(profile(tracks, features))
    with settings(spark, {"spark.sql.autoBroadcastJoinThreshold": "50"}):
        assert_rows(profile(tracks, features), expected)


def test_overlapping_small_scans_use_smallest_limit_and_exit_in_any_order(spark):
    original = spark.conf.get(conf_key := "spark.sql.files.maxPartitionBytes")
    with ExitStack() as outer_stack:
        outer_stack.enter_context(scratch.small_scans(spark))
        with scratch.small_scans(spark, scratch.SORT_TASK_BYTES):
            assert spark.conf.get(conf_key) == str(scratch.TASK_BYTES)
            outer_stack.close()
            assert spark.conf.get(conf_key) == str(scratch.SORT_TASK_BYTES)
    assert spark.conf.get(conf_key) == original


def test_unpartitioned_table_stores_each_track_in_one_file(spark):
    lake, names = Lake.scratch(spark), list("abcdef")
    tracks = frame(
        spark,
        "top_tracks",
        [track(name, listener_id=i) for i in range(8) for name in names],
    )
    lake.top_tracks.replace(scratch.materialize(tracks.repartition(4, "listener_id")))
    assert (
        sorted(
            name
            for ids in read_track_ids_by_file(lake.top_tracks.path)
            for name in set(ids)
        )
        == names
    )
    assert_rows(lake.top_tracks.read(), rows_of(tracks))


def test_landed_file_is_sorted_by_track_id(spark, lake):
    responses = [
        make_list_response(i, [item(track_id, "Band") for track_id in "cab"])
        for i in (1, 2)
    ]
    ingest.land_responses(lake, frame(spark, "list_responses", responses))
    assert read_track_ids_by_file(lake.stage) == [list("aabbcc")]


def test_weekly_profile_of_large_catalog_avoids_full_shuffle(spark):
    tracks, features = make_stable_tables(spark)
    expected = rows_of(profiles.profile_by_week(tracks, features))
    with settings(
        spark, {"spark.sql.autoBroadcastJoinThreshold": "1000"}
    ), shuffle_sizes(spark) as sizes:
        assert not joins.fits_broadcast(profiles.feature_totals(features))
        assert_rows(profiles.profile_by_week(tracks, features), expected)
    assert 0 < sum(row_count for row_count, _ in sizes) < tracks.count()


@pytest.mark.parametrize("broadcast_bytes", ["-1", "1000"])
def test_weekly_profile_of_large_catalog_materializes_totals_by_week_not_by_list(
    spark, monkeypatch, broadcast_bytes
):
    tracks, features = make_stable_tables(spark)
    tracks = tracks.withColumn("listener_id", F.nullif("listener_id", F.lit(3)))
    expected = rows_of(profiles.profile_by_week(tracks, features))
    materialized = []

    def spy_materialize(df):
        materialized.append(scratch.materialize(df))
        return materialized[-1]

    monkeypatch.setattr(profiles, "materialize", spy_materialize)
    with settings(spark, {"spark.sql.autoBroadcastJoinThreshold": broadcast_bytes}):
        assert_rows(profiles.profile_by_week(tracks, features), expected)
    assert 0 < materialized[-1].count() < len(expected)


def test_append_to_unpartitioned_table_sorts_without_shuffle(spark):
    lake, names = Lake.scratch(spark), list("fedcba")
    tracks = frame(
        spark,
        "top_tracks",
        [track(name, listener_id=i) for i in range(8) for name in names],
    )
    tracks = scratch.materialize(tracks.repartition(4, "listener_id"))
    with shuffle_sizes(spark) as sizes:
        lake.top_tracks.append(tracks)
    ids_by_file = read_track_ids_by_file(lake.top_tracks.path)
    assert sizes == [] and ids_by_file == list(map(sorted, ids_by_file))
    assert_rows(lake.top_tracks.read(), rows_of(tracks))
