"""DuckDB reference queries that the tests use to verify the charts."""

from tracklake.operators.lists_sql import IDENTIFIED

CREDITS = """
credits AS (
    FROM (
        SELECT *, date_trunc('week', loaded_at)::DATE AS week_start,
               unnest(list_distinct(string_split(artists_name, ', '))) AS artist_name
        FROM top_tracks
    ) WHERE artist_name <> ''
)"""

DAILY_TRACK_CHART = f"""
WITH {IDENTIFIED},
reach AS (
    SELECT day, track_id, count(DISTINCT listener_id) AS listeners, min(list_rank) AS best_rank
    FROM identified GROUP BY ALL
)
SELECT day, row_number() OVER (PARTITION BY day ORDER BY listeners DESC, best_rank, track_id)::INT AS position,
       track_id, listeners, best_rank, listeners / audience AS listener_share
FROM reach JOIN (SELECT day, count(DISTINCT listener_id) AS audience FROM identified GROUP BY day) USING (day)
QUALIFY position <= 100
"""

WEEKLY_ARTIST_CHART = f"""
WITH {CREDITS},
reach AS (
    SELECT week_start, artist_name, count(DISTINCT listener_id) AS listeners, count(DISTINCT track_id) AS tracks,
           count(*) AS track_rows
    FROM credits WHERE loaded_at IS NOT NULL GROUP BY ALL
)
SELECT week_start,
       row_number() OVER (PARTITION BY week_start ORDER BY listeners DESC, track_rows DESC, artist_name)::INT
           AS position,
       artist_name, listeners, tracks, track_rows
FROM reach QUALIFY position <= 50
"""

TRENDING_TRACKS = f"""
WITH {IDENTIFIED},
reach AS (SELECT week_start, track_id, count(DISTINCT listener_id) AS listeners FROM identified GROUP BY ALL),
gains AS (
    SELECT r.*, coalesce(p.listeners, 0) AS previous_listeners, r.listeners - previous_listeners AS gain
    FROM reach r LEFT JOIN reach p ON p.track_id = r.track_id AND p.week_start = r.week_start - 7
    WHERE r.week_start - 7 IN (SELECT week_start FROM reach)
)
SELECT week_start,
       row_number() OVER (PARTITION BY week_start ORDER BY gain DESC, previous_listeners, track_id)::INT AS position,
       track_id, listeners, previous_listeners, gain
FROM gains WHERE gain > 0 QUALIFY position <= 50
"""
