"""Batch DuckDB reference queries used in tests to verify the final output of the track streaming jobs."""

from tracklake.operators.lists_sql import IDENTIFIED
from tracklake.operators.profiles_sql import MEANS, PAIRS

STREAM_SNAPSHOT_PROFILE = f"WITH {PAIRS} SELECT loaded_at, count(*) AS paired_rows, {MEANS} FROM pairs GROUP BY ALL"

STREAM_ENRICHMENT_QUEUE = """
SELECT track_id, min(loaded_at) AS first_loaded_at, max(loaded_at) AS last_loaded_at, count(*) AS sightings
FROM top_tracks ANTI JOIN audio_features USING (track_id) WHERE track_id IS NOT NULL GROUP BY track_id
"""

STREAM_CURRENT_LISTS = f"""
WITH {IDENTIFIED}
SELECT listener_id, track_id, loaded_at, min(list_rank) AS list_rank, max(popularity) AS popularity
FROM (FROM identified QUALIFY loaded_at = max(loaded_at) OVER (PARTITION BY listener_id))
GROUP BY ALL
"""
