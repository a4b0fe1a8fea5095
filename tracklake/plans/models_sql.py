"""DuckDB reference SQL for the model tables, used to verify the queries in tests."""

from tracklake.operators import profiles_sql
from tracklake.operators.features_sql import FEATURE_LIST, FEATURE_LOADS

STG_TOP_TRACKS = (
    "SELECT track_id, track_name, artists_name, popularity, loaded_at FROM top_tracks"
)

STG_AUDIO_FEATURES = f"SELECT track_id, {FEATURE_LIST}, loaded_at FROM audio_features"

SNAPSHOT_PROFILE = MATERIALIZE_TABLE = profiles_sql.snapshot_profile_sql("top_tracks")

_LOAD_TIME_AGGREGATES = "count(DISTINCT loaded_at) AS load_times, min(loaded_at) AS first_loaded_at, max(loaded_at) AS last_loaded_at"

REFRESH_MODELS = f"""
SELECT 'stg_top_tracks' AS model, count(*) AS row_count, 5 AS column_count, {_LOAD_TIME_AGGREGATES} FROM top_tracks
UNION ALL SELECT 'stg_audio_features', count(*), 15, {_LOAD_TIME_AGGREGATES} FROM audio_features
UNION ALL SELECT 'inter_top_weekly_audio_features', count(*), 9, {_LOAD_TIME_AGGREGATES} FROM ({SNAPSHOT_PROFILE})
"""

FEATURE_VERSION_HISTORY = f"""
WITH {FEATURE_LOADS},
starts AS (
    SELECT * FROM feature_loads
    QUALIFY [{FEATURE_LIST}] IS DISTINCT FROM lag([{FEATURE_LIST}]) OVER (PARTITION BY track_id ORDER BY loaded_at)
)
SELECT track_id, (row_number() OVER loads)::INT AS version, loaded_at AS valid_from,
       lead(loaded_at) OVER loads AS valid_to, {FEATURE_LIST}
FROM starts WINDOW loads AS (PARTITION BY track_id ORDER BY loaded_at)
"""
