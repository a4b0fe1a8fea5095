"""The staged rows and the checks of the stage in DuckDB SQL. The tests compare the queries with these."""

_TOKEN = "nullif(regexp_extract(file_path, '[0-9]{8}_[0-9]{6}'), '')"
_TIME = "try_strptime(snapshot_token, '%Y%m%d_%H%M%S')"

STAGED = f"""
staged AS (
    SELECT file_path, {_TOKEN} AS snapshot_token, {_TIME} AS snapshot_at,
           track_name, track_id, artists_name, TRY_CAST(round(popularity) AS BIGINT) AS popularity,
           listener_id, list_rank,
           file_path IN (SELECT file_path FROM load_history WHERE status = 'loaded') AS was_loaded,
           snapshot_token IS NOT NULL AND snapshot_at IS NULL AS unreal
    FROM staged_rows WHERE ends_with(file_path, '.parquet')
),
expired AS (
    SELECT DISTINCT file_path, {_TOKEN} AS snapshot_token, {_TIME} AS snapshot_at
    FROM load_history ANTI JOIN staged_rows USING (file_path) WHERE status = 'loaded'
)"""


def track_columns(loaded_at: str) -> str:
    """The columns of the tracks table, with the given expression as the time."""
    return f"track_name, track_id, artists_name, popularity, {loaded_at} AS loaded_at, listener_id, list_rank"


PENDING_STAGED_ROWS = f"SELECT {track_columns('snapshot_at')} FROM staged WHERE NOT was_loaded AND NOT unreal"

TYPED_PROJECTION = f"""
WITH {STAGED} SELECT track_name, track_id, artists_name, popularity, listener_id, list_rank FROM staged
"""

EXTRACT_SNAPSHOT_TOKEN = f"""
SELECT file_path, count(*) AS row_count, {_TOKEN} AS snapshot_token FROM staged_rows GROUP BY file_path
"""

PARSE_SNAPSHOT_TIME = f"""
SELECT snapshot_token, {_TIME} AS snapshot_at, count(*) AS files, sum(row_count)::BIGINT AS row_count
FROM ({EXTRACT_SNAPSHOT_TOKEN}) GROUP BY snapshot_token
"""

STAGE_LOAD_RECONCILIATION = f"""
WITH {STAGED},
expected AS (SELECT snapshot_at, listener_id, list_rank, track_id FROM staged WHERE was_loaded),
stored AS (SELECT loaded_at AS snapshot_at, listener_id, list_rank, track_id FROM top_tracks),
missing AS (FROM expected EXCEPT ALL FROM stored),
extra AS (FROM stored EXCEPT ALL FROM expected)
SELECT snapshot_at,
       count(DISTINCT file_path) FILTER (was_loaded) AS loaded_files,
       count(DISTINCT file_path) FILTER (NOT was_loaded) AS waiting_files,
       (SELECT count(*) FROM expired e WHERE e.snapshot_at = s.snapshot_at) AS expired_files,
       count(*) FILTER (was_loaded) AS expected_rows, count(*) FILTER (NOT was_loaded) AS waiting_rows,
       (SELECT count(*) FROM stored t WHERE t.snapshot_at = s.snapshot_at) AS table_rows,
       (SELECT count(*) FROM missing m WHERE m.snapshot_at = s.snapshot_at) AS missing_rows,
       (SELECT count(*) FROM extra x WHERE x.snapshot_at = s.snapshot_at) AS extra_rows
FROM staged s WHERE snapshot_at IS NOT NULL GROUP BY snapshot_at
"""

STAGE_DUPLICATE_FILES = f"""
WITH {STAGED},
contents AS (
    SELECT file_path, was_loaded, count(*) AS row_count,
           list_sort(list((artists_name, track_name, track_id, popularity, listener_id, list_rank))) AS content
    FROM staged GROUP BY file_path, was_loaded
)
SELECT file_path, CASE WHEN was_loaded THEN 'loaded' ELSE 'waiting' END AS state,
       first_value(file_path) OVER (PARTITION BY content ORDER BY was_loaded DESC, file_path) AS copy_of, row_count
FROM contents QUALIFY copy_of <> file_path
"""
