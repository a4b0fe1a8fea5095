"""DuckDB reference SQL for each track's effect on the weekly profile, computed over a plain left join."""

from tracklake.operators.profiles_sql import PAIRS

PROFILE_CHANGE_DRIVERS = f"""
WITH {PAIRS},
measured AS (
    SELECT date_trunc('week', loaded_at)::DATE AS week, track_id,
           unnest(['popularity', 'danceability', 'energy', 'loudness', 'speechiness', 'tempo', 'liveness',
                   'duration_seconds']) AS measure,
           unnest([popularity::DOUBLE, danceability, energy, loudness, speechiness, tempo, liveness,
                   duration_ms / 1000.0]) AS value
    FROM pairs WHERE loaded_at IS NOT NULL
),
weeks AS (SELECT week, measure, count(*) AS n, favg(value) AS mean FROM measured WHERE isfinite(value) GROUP BY ALL),
shares AS (
    SELECT week, measure, track_id, count(*) / any_value(n) AS fraction, favg(value) AS mean
    FROM measured JOIN weeks USING (week, measure) WHERE isfinite(value) GROUP BY week, measure, track_id
)
SELECT w.week AS week_start, w.measure, track_id,
       coalesce(sum(fraction) FILTER (s.week = w.week), 0) AS share,
       coalesce(sum(fraction) FILTER (s.week = b.week), 0) AS previous_share,
       sum(if(s.week = w.week, 1, -1) * fraction * (s.mean - b.mean)) AS effect
FROM weeks w
JOIN weeks b ON b.measure = w.measure AND b.week = w.week - 7
JOIN shares s ON s.measure = w.measure AND s.week IN (w.week, b.week)
GROUP BY w.week, w.measure, track_id
"""
