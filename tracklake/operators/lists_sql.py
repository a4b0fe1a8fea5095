"""The stored lists in DuckDB SQL. The tests compare the queries with these."""

IDENTIFIED = """
identified AS (
    SELECT *, loaded_at::DATE AS day, date_trunc('week', loaded_at)::DATE AS week_start
    FROM top_tracks WHERE track_id IS NOT NULL AND loaded_at IS NOT NULL
)"""

LISTED = "listed AS (SELECT DISTINCT listener_id, track_id FROM top_tracks WHERE track_id IS NOT NULL)"

TOP_N_PER_SNAPSHOT = """
SELECT listener_id, loaded_at,
       row_number() OVER (PARTITION BY listener_id, loaded_at ORDER BY list_rank, track_id NULLS LAST)::INT AS position,
       track_id, list_rank
FROM (SELECT listener_id, loaded_at, track_id, min(list_rank) AS list_rank FROM top_tracks GROUP BY ALL)
QUALIFY position <= 25
"""
