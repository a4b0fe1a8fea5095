"""The replayed fetches in DuckDB SQL. The tests compare the queries with these."""

from tracklake.operators.features_sql import FEATURE_LIST
from tracklake.operators.pending_sql import PENDING_TRACKS
from tracklake.operators.responses_sql import LISTS, LOOKUPS

RANKED_API_SOURCE = """
SELECT q.* EXCLUDE sent_at, fetched_at, status, body,
       CASE WHEN fetched_at IS NULL THEN 'no_response' ELSE error END AS error
FROM list_requests q LEFT JOIN (SELECT DISTINCT * FROM list_responses) USING (request_id)
"""

KEYED_API_LOOKUP = f"""
WITH {LOOKUPS}
SELECT track_id,
       CASE WHEN response_id IS NULL THEN 'no_response' WHEN reason IN ('bad_body', 'empty') THEN 'unusable_body'
            ELSE coalesce(reason, 'ok') END AS outcome,
       status, CASE WHEN outcome = 'ok' THEN body END AS body
FROM (SELECT DISTINCT track_id FROM top_tracks ANTI JOIN audio_features USING (track_id) WHERE track_id IS NOT NULL)
LEFT JOIN (FROM lookups WHERE recency = 1) USING (track_id)
"""

ENRICH_AUDIO_FEATURES = f"""
WITH {LOOKUPS}
SELECT track_id, {FEATURE_LIST}, loaded_at
FROM ({PENDING_TRACKS}) JOIN lookups USING (track_id) WHERE recency = 1 AND reason IS NULL
"""

LIVE_API_FETCH = f"""
WITH {LISTS}, {LOOKUPS},
calls AS (
    SELECT 'list' AS endpoint, request_id, q.listener_id, fetched_at, status, reason, NULL::VARCHAR AS track_id
    FROM list_requests q LEFT JOIN lists USING (request_id)
    UNION ALL
    SELECT 'features', NULL, NULL, fetched_at, status, reason, track_id
    FROM (SELECT DISTINCT track_id FROM kept_items SEMI JOIN list_requests USING (request_id))
    LEFT JOIN (FROM lookups WHERE recency = 1) USING (track_id)
    WHERE track_id IS NOT NULL
)
SELECT endpoint, request_id, listener_id, fetched_at, status,
       CASE WHEN fetched_at IS NULL THEN 'transport_error' ELSE coalesce(reason, 'ok') END AS outcome, track_id
FROM calls
"""
