"""The pending track loads in DuckDB SQL. The tests compare the queries with these."""

HIGH_WATER_MARK = "SELECT max(loaded_at) AS mark FROM audio_features"

NEWER_THAN_MARK = f"SELECT * FROM top_tracks WHERE ({HIGH_WATER_MARK}) IS NULL OR loaded_at > ({HIGH_WATER_MARK})"

DISTINCT_TRACK_LOADS = "SELECT DISTINCT track_id, loaded_at FROM top_tracks"

PENDING_TRACKS = f"SELECT DISTINCT track_id, loaded_at FROM ({NEWER_THAN_MARK})"

TRACKS_MISSED_BY_MARK = f"""
SELECT track_id, count(*) AS track_rows, count(DISTINCT listener_id) AS listeners,
       min(loaded_at) AS first_loaded_at, max(loaded_at) AS last_loaded_at
FROM top_tracks ANTI JOIN audio_features USING (track_id) ANTI JOIN ({PENDING_TRACKS}) USING (track_id)
WHERE track_id IS NOT NULL
GROUP BY track_id
"""
