"""The features table after an ingest, in DuckDB SQL. The tests compare the query with this."""

from tracklake.operators.features_sql import FEATURE_LIST
from tracklake.operators.responses_sql import LOOKUPS
from tracklake.plans.load_sql import LOAD_TIME

INGEST_AUDIO_FEATURES = f"""
WITH {LOOKUPS}
SELECT *, NULL::VARCHAR AS landing_key FROM audio_features
UNION ALL
SELECT track_id, {FEATURE_LIST}, {LOAD_TIME}, 'audio-features/2025/03/17/audio-features_20250317_000000.parquet'
FROM lookups ANTI JOIN audio_features USING (track_id)
WHERE reason IS NULL
QUALIFY row_number() OVER (PARTITION BY track_id ORDER BY fetched_at DESC, response_id DESC) = 1
"""
