"""The merged tables in DuckDB SQL, each stated in one pass. The tests compare the queries with these."""

from tracklake.operators.feature_csv_sql import CSV_LINES
from tracklake.operators.features_sql import FEATURE_LIST, FEATURES_DESC_ORDER
from tracklake.operators.profiles_sql import snapshot_profile_sql
from tracklake.operators.responses_sql import LOOKUPS

FEATURES_UPSERT = f"""
WITH {LOOKUPS},
candidates AS (
    SELECT track_id, {FEATURE_LIST}, loaded_at, 'table' AS source, NULL AS response_id FROM audio_features
    UNION ALL
    SELECT track_id, {FEATURE_LIST}, fetched_at, 'api', response_id FROM lookups WHERE reason IS NULL
)
SELECT * EXCLUDE response_id FROM candidates WHERE track_id IS NOT NULL
QUALIFY row_number() OVER (
    PARTITION BY track_id ORDER BY loaded_at DESC NULLS LAST, source, response_id DESC, {FEATURES_DESC_ORDER}
) = 1
"""

TRACK_DIMENSION_UPSERT = """
SELECT track_id, track_name, artists_name, popularity,
       min(loaded_at) OVER track AS first_loaded_at, max(loaded_at) OVER track AS last_loaded_at
FROM top_tracks WHERE track_id IS NOT NULL
WINDOW track AS (PARTITION BY track_id)
QUALIFY row_number() OVER (
    PARTITION BY track_id
    ORDER BY loaded_at DESC NULLS LAST, popularity DESC NULLS LAST,
             track_name DESC NULLS LAST, artists_name DESC NULLS LAST
) = 1
"""

ENRICHED_SNAPSHOT_PROFILE = f"""
WITH {CSV_LINES},
known AS (SELECT track_id, {FEATURE_LIST} FROM ({FEATURES_UPSERT})),
best AS (
    FROM known
    UNION ALL
    SELECT track_id, {FEATURE_LIST} FROM accepted_lines ANTI JOIN known USING (track_id)
    QUALIFY row_number() OVER (PARTITION BY track_id ORDER BY file_name DESC, line_no DESC) = 1
)
{snapshot_profile_sql("top_tracks", "best")}
"""
