"""DuckDB reference SQL for the results of table maintenance, used to verify the queries in tests."""

from tracklake.operators.profiles_sql import MEANS
from tracklake.operators.stage_state_sql import (
    STAGED,
    PENDING_STAGED_ROWS,
    track_columns,
)

TOP_TRACKS_COMPACTION = "SELECT *, loaded_at::DATE AS load_date, count(*) AS copies FROM top_tracks GROUP BY ALL"

SNAPSHOT_BACKFILL_REPLACE = f"""
WITH {STAGED},
replacement AS (
    SELECT DISTINCT {track_columns("snapshot_at")}
    FROM staged ANTI JOIN expired USING (snapshot_at) WHERE snapshot_at IS NOT NULL
)
SELECT * FROM top_tracks ANTI JOIN replacement USING (loaded_at)
UNION ALL
SELECT * FROM replacement
"""

INCREMENTAL_PROFILE_REFRESH = f"""
WITH {STAGED},
tracks AS (SELECT *, false AS is_new FROM top_tracks UNION ALL SELECT *, true FROM ({PENDING_STAGED_ROWS}))
SELECT t.loaded_at,
       CASE WHEN bool_and(is_new) THEN 'inserted' WHEN bool_or(is_new) THEN 'updated' ELSE 'kept' END AS change,
       {MEANS}
FROM tracks t LEFT JOIN audio_features USING (track_id) GROUP BY t.loaded_at
"""
