"""Run a job and print its result as one line of JSON. Exit with a non-zero status if the job fails."""

import json
import logging
from argparse import ArgumentParser, ArgumentTypeError, Namespace
from collections.abc import Callable, Sequence
from dataclasses import asdict
from datetime import date, datetime

from pyspark.sql import DataFrame, SparkSession

from tracklake.functions.times import utc_now
from tracklake.operators.responses import (
    DAILY_TIME_RANGE,
    LIST_LIMIT,
    LONGER_TIME_RANGES,
)
from tracklake.plans import (
    daily,
    dimensions,
    erasure,
    feature_ingest,
    fetch,
    ingest,
    load,
    maintenance,
    models,
)
from tracklake.reports import REPORTS
from tracklake.schemas import get_source_schema
from tracklake.session import build_session
from tracklake.sources import files
from tracklake.sources.catalog import catalog_sources, read_source, source_path
from tracklake.sources.lake import Lake
from tracklake.sources.landing import export_snapshots
from tracklake.sources.scratch import working_space
from tracklake.sources.service import ServiceClient
from tracklake.sources.warehouse import Warehouse, read_new_tracks
from tracklake.streaming import responses as response_streams
from tracklake.streaming import tracks as track_streams
from tracklake.streaming.jobs import StreamJob, read_stream

Command = Callable[[SparkSession, Namespace], dict]

# Streaming job name -> (job factory, streaming sources, static lookup tables in the lake).
STREAM_JOBS: dict[str, tuple[Callable[..., StreamJob], list[str], list[str]]] = {
    "ingest": (response_streams.ingest_job, ["list_responses"], []),
    "error-windows": (response_streams.error_windows_job, ["feature_responses"], []),
    "failure-episodes": (response_streams.failure_episodes_job, ["list_responses"], []),
    "request-match": (
        response_streams.request_match_job,
        ["list_requests", "list_responses"],
        [],
    ),
    "profile": (track_streams.profile_job, ["top_tracks"], ["audio_features"]),
    "enrichment-queue": (
        track_streams.enrichment_queue_job,
        ["top_tracks"],
        ["audio_features"],
    ),
    "current-lists": (track_streams.current_lists_job, ["top_tracks"], []),
}


def _parse_time(text: str) -> datetime:
    return utc_now() if text == "now" else datetime.fromisoformat(text)


def _parse_table_mapping(text: str) -> tuple[str, str]:
    source, _, table = text.partition("=")
    if source not in ("top_tracks", "audio_features") or not table:
        raise ArgumentTypeError("expected top_tracks=TABLE or audio_features=TABLE")
    return source, table


def _open_lake(spark: SparkSession, args: Namespace) -> Lake:
    return Lake(spark, args.lake, args.stage, prefix=args.prefix)


def _read_responses(lake: Lake, args: Namespace) -> DataFrame:
    if args.responses is None:
        return lake.list_responses.read_dated()
    return lake.spark.read.schema(get_source_schema("list_responses")).parquet(
        args.responses
    )


def _create_client(spark: SparkSession, args: Namespace) -> ServiceClient:
    return (
        fetch.replay_client(spark, args.replay)
        if args.replay
        else ServiceClient.from_environment()
    )


def _count_by_value(df: DataFrame, column: str) -> dict:
    """Return the row count for each value of a low-cardinality column."""
    return dict(df.groupBy(column).count().collect())


def _import(spark: SparkSession, args: Namespace) -> dict:
    """Initialise the lake's raw tables and load history from a source folder, skipping tables already written."""
    lake = _open_lake(spark, args)
    tables = {
        "top_tracks": lake.top_tracks,
        "audio_features": lake.audio_features,
        "load_history": lake.load_history,
    }
    return {
        name: table.rows_of(
            table.replace(read_source(spark, args.sources, name))
        ).count()
        for name, table in tables.items()
        if not table.changes() and files.exists(spark, source_path(args.sources, name))
    }


def _fetch(spark: SparkSession, args: Namespace) -> dict:
    """Fetch the requested lists and their tracks' features, and store every response."""
    requests = spark.read.schema(get_source_schema("list_requests")).parquet(
        args.requests
    )
    calls = fetch.fetch_lists_and_features(
        _open_lake(spark, args), requests, _create_client(spark, args)
    )
    return _count_by_value(calls, "outcome")


def _fetch_run(spark: SparkSession, args: Namespace) -> dict:
    """Fetch one list per listener. Reuse the same run time to resume an interrupted run."""
    lake = _open_lake(spark, args)
    requests = fetch.plan_requests(
        lake,
        spark.read.parquet(args.listeners),
        args.run_at,
        args.time_range,
        args.limit,
    )
    return {
        "calls": fetch.fetch_lists(
            lake, requests, ServiceClient.from_environment()
        ).count()
    }


def _ingest(spark: SparkSession, args: Namespace) -> dict:
    """Stage new list responses and load all pending files."""
    lake = _open_lake(spark, args)
    return asdict(ingest.ingest(lake, _read_responses(lake, args)))


def _ingest_features(spark: SparkSession, args: Namespace) -> dict:
    """Stage fetched features for tracks that are missing them, and load them into the features table."""
    lake = Lake(spark, args.lake, args.stage)
    if args.responses is None:
        responses = lake.feature_responses.read()
    else:
        responses = spark.read.schema(get_source_schema("feature_responses")).parquet(
            args.responses
        )
    return asdict(
        feature_ingest.ingest_features(lake, responses, args.run_at, args.prefix)
    )


def _load(spark: SparkSession, args: Namespace) -> dict:
    """Append pending staged files to the tracks table."""
    return asdict(load.load_stage(_open_lake(spark, args), args.load_time))


def _load_csv(spark: SparkSession, args: Namespace) -> dict:
    """Append pending CSV files to the features table."""
    lake = _open_lake(spark, args)
    return asdict(
        load.load_feature_csv(
            lake, args.csv or lake.csv_folder, args.load_time, args.only_missing
        )
    )


def _enrich(spark: SparkSession, args: Namespace) -> dict:
    """Fetch audio features for track loads awaiting enrichment."""
    lake = _open_lake(spark, args)
    result = fetch.enrich_pending(
        lake,
        lake.top_tracks.read_dated(),
        lake.audio_features.read(),
        _create_client(spark, args),
    )
    return {
        "status": result.status,
        "records": result.features.count(),
        "failed": result.failures.count(),
    }


def _backfill(spark: SparkSession, args: Namespace) -> dict:
    """Backfill missing audio features for all listed tracks, regardless of load time."""
    lake = _open_lake(spark, args)
    calls = fetch.backfill_features(
        lake,
        lake.top_tracks.read(),
        lake.audio_features.read(),
        _create_client(spark, args),
    )
    return _count_by_value(calls, "outcome")


def _refresh(spark: SparkSession, args: Namespace) -> dict:
    """Rebuild all or selected model tables from the lake's raw tables or from catalog tables."""
    lake = _open_lake(spark, args)
    sources = catalog_sources(spark, dict(args.source_table), lake.source)
    return {
        name: df.count()
        for name, df in models.refresh(lake, args.select, sources).items()
    }


def _audit_refresh(spark: SparkSession, args: Namespace) -> dict:
    """Rebuild all model tables and report row and popularity changes per load time."""
    lake = _open_lake(spark, args)
    sources = catalog_sources(spark, dict(args.source_table), lake.source)
    return _output_result(models.refresh_with_audit(lake, sources), args.out)


def _erase(spark: SparkSession, args: Namespace) -> dict:
    """Erase listeners from all tables and staged files. If none are given, resume an interrupted erasure."""
    listeners = spark.read.parquet(args.of) if args.of else None
    result = erasure.erase_listeners(Lake(spark, args.lake, args.stage), listeners)
    summary = {
        "status": result.status,
        "rewritten_files": result.rewritten.count(),
        "unreadable_files": result.unreadable,
    }
    if args.files_out:
        result.rewritten.write.parquet(args.files_out)
    return summary | _output_result(result.rows, args.out)


def _daily(spark: SparkSession, args: Namespace) -> dict:
    """Ingest responses, load fallback features and rebuild all models."""
    lake = _open_lake(spark, args)
    report = daily.run_daily(
        lake, _read_responses(lake, args), args.csv or lake.csv_folder, args.load_time
    )
    row_counts = {name: df.count() for name, df in report.models.items()}
    return {
        "tracks": asdict(report.tracks),
        "features": asdict(report.features),
        "models": row_counts,
    }


def _orchestrated(spark: SparkSession, args: Namespace) -> dict:
    """Stage responses, load them with the given load time and rebuild the tracks staging table. Retry failed tasks once."""
    lake = _open_lake(spark, args)
    return {
        models.STAGED_TRACKS: daily.run_orchestrated(
            lake, _read_responses(lake, args), args.load_time
        ).count()
    }


def _dimensions(spark: SparkSession, args: Namespace) -> dict:
    """Upsert new raw records into the dimension tables, which hold one current row per track."""
    return {"merged_changes": dimensions.update_dimensions(_open_lake(spark, args))}


def _update_profile(spark: SparkSession, args: Namespace) -> dict:
    """Update the incremental profile, recomputing only the snapshots that changed since the last update."""
    return _count_by_value(
        maintenance.update_profile(_open_lake(spark, args)), "change"
    )


def _superseded(spark: SparkSession, args: Namespace) -> dict:
    """List folders no longer needed by any table, for cleanup by the storage lifecycle policy."""
    return {"folders": _open_lake(spark, args).superseded_folders()}


def _compact(spark: SparkSession, args: Namespace) -> dict:
    """Deduplicate the tracks table and compact its small files."""
    return {
        "rows": maintenance.compact_tracks(_open_lake(spark, args), args.since).count()
    }


def _repair(spark: SparkSession, args: Namespace) -> dict:
    """Load pending files, then replace every snapshot whose files are all still staged."""
    lake = _open_lake(spark, args)
    load.load_stage(lake)
    return {
        "days": maintenance.repair_snapshots(
            lake, lake.staged_rows(), lake.source("load_history")
        )
    }


def _export(spark: SparkSession, args: Namespace) -> dict:
    """Export the stored snapshots to another stage as date-partitioned Parquet."""
    lake = _open_lake(spark, args)
    return {
        "rows_without_time": export_snapshots(
            lake.top_tracks.read(), args.to, lake.prefix
        )
    }


def _stream(spark: SparkSession, args: Namespace) -> dict:
    """Run a streaming job that updates a table as files arrive in a source folder."""
    lake = _open_lake(spark, args)
    make_job, stream_sources, lookup_tables = STREAM_JOBS[args.job]
    streams = [
        read_stream(spark, source_path(args.sources, name), name)
        for name in stream_sources
    ]
    job = make_job(lake, *streams, *map(lake.source, lookup_tables))
    job.start(args.interval).awaitTermination()
    return {"table": job.table.path}


def _output_result(df: DataFrame, output_path: str | None) -> dict:
    if output_path is None:
        df.show(truncate=40)
    else:
        df.write.parquet(output_path)
    return {"columns": df.columns, "written_to": output_path}


def _report(spark: SparkSession, args: Namespace) -> dict:
    """Run a report on a source folder or a lake."""
    return _output_result(REPORTS[args.name](spark, args.sources), args.out)


def _read_model(spark: SparkSession, args: Namespace) -> dict:
    """Read the current version of a stored model."""
    return _output_result(
        models.read_model(_open_lake(spark, args), args.model), args.out
    )


def _read_warehouse(spark: SparkSession, args: Namespace) -> dict:
    """Read track rows newer than the feature watermark from an external SQL warehouse."""
    return _output_result(
        read_new_tracks(spark, Warehouse.from_environment(), args.connections), args.out
    )


_OPTIONS = {
    "--lake": {"required": True, "help": "root folder of the stored tables"},
    "--stage": {"help": "folder of the landing files; LAKE/stage by default"},
    "--prefix": {
        "help": "the one folder of the stage to land files in and load them from"
    },
    "--source-table": {
        "type": _parse_table_mapping,
        "action": "append",
        "default": [],
        "metavar": "SOURCE=TABLE",
        "help": "read a source from a table of the catalog, as in top_tracks=raw.top_tracks; may be repeated",
    },
    "--sources": {
        "required": True,
        "help": "folder that holds each source table as NAME.parquet",
    },
    "--requests": {"required": True, "help": "Parquet table of list requests"},
    "--listeners": {
        "required": True,
        "help": "Parquet table with a listener_id column",
    },
    "--of": {"help": "Parquet table with the listener_id of everyone to erase"},
    "--files-out": {
        "help": "new folder for a Parquet table of the rewritten files and the rows left in each"
    },
    "--run-at": {
        "type": _parse_time,
        "default": "now",
        "help": "UTC time of the run, which dates its snapshot",
    },
    "--time-range": {
        "default": DAILY_TIME_RANGE,
        "choices": (DAILY_TIME_RANGE, *LONGER_TIME_RANGES),
    },
    "--limit": {
        "type": int,
        "default": LIST_LIMIT,
        "help": "tracks to ask for in each list",
    },
    "--responses": {
        "help": "Parquet log of responses; by default those that 'fetch' stored"
    },
    "--replay": {
        "help": "source folder whose response logs answer in place of the live service"
    },
    "--csv": {"help": "folder of the fallback CSV files; LAKE/csv by default"},
    "--only-missing": {
        "action": "store_true",
        "help": "add only tracks that have no features yet",
    },
    "--load-time": {
        "type": _parse_time,
        "default": "now",
        "help": "UTC time to stamp the rows with, or 'now'",
    },
    "--select": {
        "nargs": "+",
        "choices": models.MODELS,
        "help": "the models to rebuild",
    },
    "--since": {
        "type": date.fromisoformat,
        "help": "first day to rewrite; all days by default",
    },
    "--to": {"required": True, "help": "the stage to write to"},
    "--interval": {
        "help": "keep running, with a batch every so often, such as '1 minute'"
    },
    "--out": {
        "help": "new folder for the result as Parquet; without it the first rows are shown"
    },
    "--connections": {
        "type": int,
        "default": 8,
        "help": "most connections to the database at a time",
    },
    "model": {"choices": models.MODELS},
    "job": {"choices": STREAM_JOBS},
    "name": {
        "choices": REPORTS,
        "metavar": "NAME",
        "help": f"one of {', '.join(REPORTS)}",
    },
}
_LAKE = ("--lake", "--stage", "--prefix")
_COMMANDS: dict[str, tuple[Command, Sequence[str]]] = {
    "import": (_import, [*_LAKE, "--sources"]),
    "fetch": (_fetch, [*_LAKE, "--requests", "--replay"]),
    "fetch-run": (
        _fetch_run,
        [*_LAKE, "--listeners", "--run-at", "--time-range", "--limit"],
    ),
    "ingest": (_ingest, [*_LAKE, "--responses"]),
    "ingest-features": (_ingest_features, [*_LAKE, "--responses", "--run-at"]),
    "load": (_load, [*_LAKE, "--load-time"]),
    "load-csv": (_load_csv, [*_LAKE, "--csv", "--load-time", "--only-missing"]),
    "enrich": (_enrich, [*_LAKE, "--replay"]),
    "backfill": (_backfill, [*_LAKE, "--replay"]),
    "refresh": (_refresh, [*_LAKE, "--select", "--source-table"]),
    "audit-refresh": (_audit_refresh, [*_LAKE, "--source-table", "--out"]),
    "read-model": (_read_model, ["model", *_LAKE, "--out"]),
    "daily": (_daily, [*_LAKE, "--responses", "--csv", "--load-time"]),
    "orchestrated": (_orchestrated, [*_LAKE, "--responses", "--load-time"]),
    "dimensions": (_dimensions, _LAKE),
    "update-profile": (_update_profile, _LAKE),
    "compact": (_compact, [*_LAKE, "--since"]),
    "superseded": (_superseded, _LAKE),
    "repair": (_repair, _LAKE),
    "erase": (_erase, ["--lake", "--stage", "--of", "--out", "--files-out"]),
    "export": (_export, [*_LAKE, "--to"]),
    "stream": (_stream, ["job", *_LAKE, "--sources", "--interval"]),
    "report": (_report, ["name", "--sources", "--out"]),
    "read-warehouse": (_read_warehouse, ["--connections", "--out"]),
}


def build_parser() -> ArgumentParser:
    """Build the argument parser with all subcommands."""
    parser = ArgumentParser(prog="tracklake", description=__doc__)
    subparsers = parser.add_subparsers(dest="command", required=True)
    for name, (handler, options) in _COMMANDS.items():
        subparser = subparsers.add_parser(
            name, help=handler.__doc__, description=handler.__doc__
        )
        for option in options:
            subparser.add_argument(option, **_OPTIONS[option])
        subparser.set_defaults(run=handler)
    # Without --load-time, the load command derives row timestamps from the file paths.
    subparsers.choices["load"].set_defaults(load_time=None)
    subparsers.choices["ingest-features"].set_defaults(
        prefix=feature_ingest.FEATURES_PREFIX
    )
    return parser


def main(argv: Sequence[str] | None = None) -> None:
    """Run the command in ``argv``, which defaults to the command-line arguments."""
    args = build_parser().parse_args(argv)
    logging.basicConfig(format="%(asctime)s %(levelname)s %(name)s: %(message)s")
    spark = SparkSession.getActiveSession() or build_session(
        f"tracklake {args.command}"
    )
    with working_space(spark):
        print(json.dumps(args.run(spark, args)))
