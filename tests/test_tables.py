"""Tests for atomic table commits and for scratch files in the shared directory."""

from pathlib import Path
from unittest import mock
from urllib.parse import urlparse

import pyarrow as pa
import pytest
from pyspark.sql import functions as F

from tests.building import T1, T2, T3, Stopped, stop_before_commit
from tests.comparing import assert_rows
from tracklake.schemas import LONG, STRING, TIME, build_schema
from tracklake.sources import files, scratch, tables
from tracklake.sources.tables import KeyedTable, Table

SCHEMA = build_schema(name=STRING, value=LONG, at=TIME)


@pytest.fixture
def rows(spark):
    return lambda *values: spark.createDataFrame(
        pa.table(dict(zip(SCHEMA.names, zip(*values)))), SCHEMA
    ).coalesce(1)


@pytest.fixture
def table(spark, tmp_path):
    return Table(spark, str(tmp_path / "a [table]"), SCHEMA, dated_by="at")


def test_new_table_is_empty_with_declared_schema(table):
    assert table.read().isEmpty() and table.read().schema == SCHEMA


def test_append_resolves_columns_by_name_and_casts_types(spark, table):
    table.append(
        spark.createDataFrame(
            [(T1, 7, "x", "a")],
            "at timestamp_ntz, value int, other string, name string",
        )
    )
    assert_rows(table.read(), [("a", 7, T1)])


def test_reader_keeps_snapshot_when_table_is_replaced(table, rows):
    table.append(rows(("a", 1, T1)))
    table.append(rows(("b", 2, None)))
    snapshot_df = table.read()
    table.replace(rows(("c", 3, T2)))
    assert_rows(snapshot_df, [("a", 1, T1), ("b", 2, None)])
    assert_rows(table.read(), [("c", 3, T2)])


@pytest.mark.parametrize("change", [Table.append, Table.replace, Table.replace_days])
def test_uncommitted_write_is_not_visible(table, rows, change):
    table.append(rows(("a", 1, T1)))
    with stop_before_commit(table.path), pytest.raises(Stopped):
        change(table, rows(("lost", 0, T1)))
    table.append(rows(("b", 2, T1)))
    assert_rows(table.read(), [("a", 1, T1), ("b", 2, T1)])


def test_replace_days_preserves_files_in_other_partitions(table, rows):
    table.append(rows(("a", 1, T1), ("b", 2, T2), ("undated", 0, None)))
    untouched_files = {
        file for file in table.read().inputFiles() if str(T2.date()) not in file
    }
    table.append(rows(("c", 3, T2)))
    table.replace_days(rows(("d", 4, T2), ("e", 5, T3)))
    table.append(rows(("f", 6, T2)))
    assert_rows(
        table.read().select("name"), [("a",), ("undated",), ("d",), ("e",), ("f",)]
    )
    assert untouched_files <= set(table.read().inputFiles())


def test_only_folders_without_current_rows_are_superseded(table, rows):
    first_commit = table.append(rows(("a", 1, T1), ("b", 2, T2)), "first")
    second_commit = table.append(rows(("c", 3, T2)))
    table.replace_days(rows(("d", 4, T2)))
    assert table.superseded_folders() == [second_commit.path]
    assert_rows(table.read_after(first_commit.number), [("d", 4, T2)])
    table.replace(table.read())
    assert len(table.superseded_folders()) == 3 and table.changes("first") == [
        first_commit
    ]


def test_upsert_replaces_all_rows_for_matching_keys_before_and_after_compaction(
    spark, tmp_path, rows
):
    table = KeyedTable(spark, str(tmp_path), SCHEMA, ["name"], fold_after=2)
    table.upsert(rows(("a", 1, T1), ("a", 2, T1), ("b", 3, T1), (None, 4, T1)), "first")
    table.upsert(rows(("a", 5, T2), (None, 6, T2)), "second")
    assert_rows(table.read().select("name", "value"), [("a", 5), ("b", 3), (None, 6)])
    table.upsert(rows(("c", 7, T3)))
    assert len(table.live_folders()) == 1 and table.labels() == {"first", "second"}
    assert_rows(
        table.read_keys(rows((None, 0, T1), ("c", 0, T1))).select("name", "value"),
        [(None, 6), ("c", 7)],
    )


def test_small_upserts_do_not_rewrite_large_base(spark, tmp_path, rows, monkeypatch):
    monkeypatch.setattr(tables, "MARKERS_PER_PAGE", 8)
    table = KeyedTable(spark, str(tmp_path), SCHEMA, ["name"])
    base = table.upsert(
        spark.range(100_000)
        .select(F.sha1(F.col("id").cast("string")).alias("name"))
        .to(SCHEMA)
    )
    for i in range(50):
        table.upsert(rows((f"key {i % 20}", i, T1)), f"batch-{i}")
    assert (
        table.live_folders()[0] == base.path
        and len(table.live_folders()) <= tables.FOLD_AFTER
    )
    assert_rows(table.read().select("value").dropna(), zip(range(30, 50)))
    assert (
        table.read().count() == 100_020
        and table.last_label() == "batch-49"
        and len(table.labels()) == 50
    )


def test_compacting_appends_preserves_each_row_exactly_once(spark, tmp_path, rows):
    table = Table(spark, str(tmp_path), SCHEMA)
    for i in range(5):
        table.append(rows(("a", i // 2, T1)))
        table.fold(max_folders=2)
    assert len(table.live_folders()) <= 2
    assert_rows(table.read().select("value"), zip([0, 0, 1, 1, 2]))


def test_reads_and_commits_do_not_list_old_markers(spark, tmp_path, rows):
    for version in range(256, 3000):
        marker = (
            tmp_path
            / tables.MARKERS
            / f"page-{version - version % 256:08d}"
            / f"{version:08d}.append.0.old"
        )
        marker.parent.mkdir(parents=True, exist_ok=True)
        marker.touch()
    table = Table(spark, str(tmp_path), SCHEMA)
    with mock.patch.object(files, "names", wraps=files.names) as listing_spy:
        assert (
            table.replace(rows(("a", 1, T1))).number == 3000
            and table.read().count() == 1
        )
    assert {Path(call.args[1]).name for call in listing_spy.call_args_list} == {
        tables.MARKERS,
        "page-00002816",
    }


def test_small_key_lookup_uses_predicate_pushdown(spark, tmp_path, rows, capsys):
    table = KeyedTable(spark, str(tmp_path), SCHEMA, ["name"])
    table.upsert(rows(("a", 1, T1), ("b", 2, T1)))
    table.read_keys(rows(("b", 0, T1))).explain("formatted")
    assert "EqualTo(name,b)" in capsys.readouterr().out


def make_stub_session(master, shared_dir):
    session = mock.Mock()
    session.conf = {scratch.SHARED_FOLDER_SETTING: shared_dir}
    session.sparkContext.configure_mock(
        master=master, **{"getCheckpointDir.return_value": None}
    )
    return session


def test_scratch_files_use_configured_shared_directory():
    assert scratch.scratch_folder(
        make_stub_session("yarn", "hdfs:///shared/"), "x"
    ).startswith("hdfs:///shared/x-")


@pytest.mark.parametrize("master", ["yarn", "local-cluster[2,1,1024]"])
def test_cluster_without_shared_directory_raises(master):
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        scratch.get_checkpoint_dir(make_stub_session(master, None))


def test_working_space_cleans_up_only_its_own_files(spark, rows):
    def write_scratch_file() -> Path:
        return Path(
            urlparse(scratch.materialize(rows(("a", 1, T1))).inputFiles()[0]).path
        )

    outer_file = write_scratch_file()
    with pytest.raises(Stopped), scratch.working_space(spark):
        inner_file = write_scratch_file()
        assert inner_file.exists()
        raise Stopped
    assert (
        not inner_file.exists()
        and outer_file.exists()
        and write_scratch_file().exists()
    )
