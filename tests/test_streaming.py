"""Tests that streaming jobs produce the same tables regardless of batch boundaries or interruptions."""

import os
from datetime import timedelta
from pathlib import Path

import pytest
from pyspark.errors import StreamingQueryException

from tests import odd_tables
from tests.building import (
    T1,
    T2,
    T3,
    Stopped,
    make_list_response,
    stop_before_commit,
    track,
    write_rows,
)
from tests.comparing import assert_rows, run_sql
from tracklake.sources.catalog import read_source
from tracklake.streaming import responses, responses_sql, tracks, tracks_sql
from tracklake.streaming.jobs import StreamJob, read_stream

JOBS = [
    (
        responses.ingest_job,
        ["list_responses"],
        [],
        responses_sql.STREAM_RESPONSE_INGEST,
    ),
    (
        responses.error_windows_job,
        ["feature_responses"],
        [],
        responses_sql.STREAM_FETCH_ERROR_WINDOWS,
    ),
    (
        responses.failure_episodes_job,
        ["list_responses"],
        [],
        responses_sql.STREAM_FAILURE_EPISODES,
    ),
    (
        responses.request_match_job,
        ["list_requests", "list_responses"],
        [],
        responses_sql.STREAM_REQUEST_RESPONSE_MATCH,
    ),
    (
        tracks.profile_job,
        ["top_tracks"],
        ["audio_features"],
        tracks_sql.STREAM_SNAPSHOT_PROFILE,
    ),
    (
        tracks.enrichment_queue_job,
        ["top_tracks"],
        ["audio_features"],
        tracks_sql.STREAM_ENRICHMENT_QUEUE,
    ),
    (tracks.current_lists_job, ["top_tracks"], [], tracks_sql.STREAM_CURRENT_LISTS),
]


class StreamInputDir:
    """Input directory where a test writes the files for one streaming source."""

    def __init__(self, spark, base_dir: Path, name: str):
        self.folder, self.name = base_dir / name, name
        self.folder.mkdir()
        self.stream = read_stream(spark, str(self.folder), name)

    def deliver(self, *rows: dict) -> Path:
        file = self.folder / f"{len(list(self.folder.iterdir()))}.parquet"
        write_rows(file, self.name, rows)
        return file


def stop_after_write(job: StreamJob) -> StreamJob:
    def write_and_stop(batch_df, label):
        job.write(batch_df, label)
        raise Stopped(label)

    return StreamJob(job.rows, job.table, write_and_stop, job.output_mode)


@pytest.mark.parametrize(
    ("make_job", "streamed", "static", "sql"),
    JOBS,
    ids=[job[0].__name__ for job in JOBS],
)
def test_recovers_from_crash_before_and_after_write(
    spark, lake, tmp_path, odd_dir, make_job, streamed, static, sql
):
    tables = odd_tables.build()
    sources = [StreamInputDir(spark, tmp_path, name) for name in streamed]
    job = make_job(
        lake,
        *(src.stream for src in sources),
        *(read_source(spark, odd_dir, name) for name in static),
    )

    def write_input_batch(batch_index: int) -> list[Path]:
        return [src.deliver(*tables[src.name][batch_index::3]) for src in sources]

    write_input_batch(0)
    job.catch_up()
    write_input_batch(1)
    with stop_before_commit(job.table.path), pytest.raises(
        StreamingQueryException, match="Stopped"
    ):
        job.catch_up()
    with pytest.raises(StreamingQueryException, match="Stopped"):
        stop_after_write(job).catch_up()
    for late_file in write_input_batch(2):
        os.utime(late_file, (1e9, 1e9))

    columns = [name for name, *_ in run_sql(odd_dir, f"DESCRIBE {sql}")]
    assert_rows(job.catch_up().select(columns), run_sql(odd_dir, sql))


def test_rejected_response_is_quarantined_once(spark, lake, tmp_path):
    source = StreamInputDir(spark, tmp_path, "list_responses")
    job = responses.ingest_job(lake, source.stream)
    error_response = make_list_response(1, status=401, body="made-up refusal")
    source.deliver(error_response)
    with stop_before_commit(job.table.path), pytest.raises(StreamingQueryException):
        job.catch_up()
    source.deliver(error_response)
    assert job.catch_up().isEmpty()
    quarantined_df = responses.get_quarantine_table(lake).read()
    assert_rows(
        quarantined_df.select("request_id", "reason", "body"),
        [(1, "http_error", "made-up refusal")],
    )


def test_late_arriving_failure_merges_two_episodes(spark, lake, tmp_path):
    source = StreamInputDir(spark, tmp_path, "list_responses")
    job = responses.failure_episodes_job(lake, source.stream)
    times = [T1 + timedelta(hours=hours) for hours in (0, 36, 72, 108.001)]
    first, second, third, last = (
        make_list_response(i, [], ts, listener_id=1, status=401)
        for i, ts in enumerate(times)
    )
    source.deliver(first, third, last)
    assert job.catch_up().count() == 3
    source.deliver(second, first)
    assert_rows(
        job.catch_up(), [(1, times[0], times[2], 3, 3), (1, times[3], times[3], 1, 1)]
    )


def test_current_list_spans_batches_and_is_replaced_only_by_newer_snapshot(
    spark, lake, tmp_path
):
    source = StreamInputDir(spark, tmp_path, "top_tracks")
    job = tracks.current_lists_job(lake, source.stream)
    source.deliver(track("a", T2), track("z", T1, listener_id=2))
    job.catch_up()
    source.deliver(track("b", T2), track("old", T1))
    assert_rows(job.catch_up().select("track_id"), [("a",), ("b",), ("z",)])
    source.deliver(track("c", T3))
    assert_rows(job.catch_up().select("track_id"), [("c",), ("z",)])
