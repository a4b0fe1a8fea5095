"""DuckDB reference SQL for the landing manifest, used to verify the queries in tests."""

_KEY_FORMAT = "'top-tracks/%Y/%m/%d/top-tracks_%Y%m%d_%H%M%S.parquet'"

DATED_PARQUET_SINK = f"""
SELECT date_trunc('second', loaded_at) AS snapshot_at, strftime(loaded_at, {_KEY_FORMAT}) AS landing_key,
       count(*) AS row_count, count(DISTINCT listener_id) AS listeners
FROM top_tracks WHERE loaded_at IS NOT NULL GROUP BY ALL
"""

SNAPSHOT_PATH = f"""
SELECT DISTINCT loaded_at, strftime(loaded_at, {_KEY_FORMAT}) AS landing_key FROM top_tracks WHERE loaded_at IS NOT NULL
"""
