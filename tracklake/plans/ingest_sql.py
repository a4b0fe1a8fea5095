"""What an ingest loads and rejects, in DuckDB SQL. The tests compare the queries with these."""

from tracklake.operators.responses_sql import LISTS, LOOKUPS
from tracklake.operators.stage_state_sql import track_columns

INGEST_TOP_TRACKS = f"""
WITH {LISTS} SELECT {track_columns("date_trunc('second', run_at)")} FROM kept_items WHERE time_range = 'short_term'
"""

RESPONSE_REJECTS = f"""
WITH {LISTS}, {LOOKUPS}
SELECT 'list' AS endpoint, request_id AS call_id, fetched_at, status, reason FROM lists WHERE reason IS NOT NULL
UNION ALL
SELECT 'features', response_id, fetched_at, status, reason FROM lookups WHERE reason IS NOT NULL
"""
