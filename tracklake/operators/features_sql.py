"""The views of the features table in DuckDB SQL. The tests compare the queries with these."""

from tracklake.schemas import FEATURES

FEATURE_LIST = ", ".join(FEATURES)
FEATURES_DESC_ORDER = ", ".join(f"{name} DESC NULLS LAST" for name in FEATURES)

FEATURE_LOADS = f"""
feature_loads AS (
    SELECT * FROM audio_features WHERE track_id IS NOT NULL AND loaded_at IS NOT NULL
    QUALIFY row_number() OVER (PARTITION BY track_id, loaded_at ORDER BY {FEATURES_DESC_ORDER}) = 1
)"""

LEFT_JOIN_FEATURES = f"""
SELECT t.*, {FEATURE_LIST}, f.loaded_at AS features_loaded_at
FROM top_tracks t LEFT JOIN audio_features f USING (track_id)
"""
