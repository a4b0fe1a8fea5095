"""The profiles in DuckDB SQL, written over the plain left join. The tests compare the queries with these."""

from tracklake.operators.features_sql import FEATURE_LOADS

PAIRS = """
pairs AS (
    SELECT t.*, f.* EXCLUDE (track_id, loaded_at)
    FROM top_tracks t LEFT JOIN audio_features f USING (track_id)
)"""

MEANS = """
    avg(popularity) AS avg_popularity, avg(danceability) AS avg_danceability, avg(energy) AS avg_energy,
    avg(loudness) AS avg_loudness, avg(speechiness) AS avg_speechiness, avg(tempo) AS avg_tempo,
    avg(liveness) AS avg_liveness, avg(duration_ms) / 1000.0 AS avg_duration_seconds"""


def snapshot_profile_sql(tracks: str, features: str = "audio_features") -> str:
    """The statement for the snapshot profile of two relations."""
    return f"SELECT t.loaded_at, {MEANS} FROM {tracks} t LEFT JOIN {features} USING (track_id) GROUP BY t.loaded_at"


GROUPED_AVG = f"""
WITH {PAIRS},
measures AS (
    SELECT loaded_at, popularity, danceability, energy, loudness, speechiness, tempo, liveness, duration_ms FROM pairs
)
SELECT loaded_at, avg(COLUMNS(* EXCLUDE loaded_at)) AS "avg_\\0", count(COLUMNS(* EXCLUDE loaded_at)) AS "\\0_values"
FROM measures GROUP BY loaded_at
"""

MS_TO_SECONDS = f"""
WITH {PAIRS}
SELECT loaded_at, avg(duration_ms) AS avg_duration_ms, avg(duration_ms) / 1000.0 AS avg_duration_seconds
FROM pairs GROUP BY loaded_at
"""

LISTENER_SNAPSHOT_PROFILE = f"""
SELECT listener_id, t.loaded_at, count(DISTINCT row_no) AS track_rows, count(*) AS paired_rows, {MEANS}
FROM (SELECT *, row_number() OVER () AS row_no FROM top_tracks) t LEFT JOIN audio_features USING (track_id)
GROUP BY listener_id, t.loaded_at
"""

WEEKLY_PROFILE = f"""
WITH {PAIRS}
SELECT week_start, listener_id, count(DISTINCT loaded_at) AS snapshots, {MEANS}
FROM (SELECT *, date_trunc('week', loaded_at)::DATE AS week_start FROM pairs WHERE loaded_at IS NOT NULL)
GROUP BY GROUPING SETS ((week_start, listener_id), (week_start))
"""

ROLLING_LISTENER_PROFILE = f"""
WITH {PAIRS},
days AS (SELECT DISTINCT listener_id, loaded_at::DATE AS day FROM top_tracks WHERE loaded_at IS NOT NULL)
SELECT listener_id, day, count(DISTINCT loaded_at::DATE)::INT AS days_seen, {MEANS}
FROM days JOIN pairs USING (listener_id)
WHERE loaded_at::DATE BETWEEN day - 6 AND day
GROUP BY listener_id, day
"""

PROFILE_ANOMALIES = f"""
WITH {PAIRS},
measured AS (
    SELECT listener_id, loaded_at::DATE AS day,
           unnest(['popularity', 'danceability', 'energy', 'tempo']) AS measure,
           unnest([popularity::DOUBLE, danceability, energy, tempo]) AS value
    FROM pairs WHERE loaded_at IS NOT NULL
),
days AS (SELECT listener_id, day, measure, avg(value) AS day_mean FROM measured WHERE isfinite(value) GROUP BY ALL)
SELECT listener_id, d.day, measure, d.day_mean, avg(b.day_mean) AS baseline_mean, count(*)::INT AS baseline_days
FROM days d JOIN days b USING (listener_id, measure)
WHERE b.day BETWEEN d.day - 14 AND d.day - 1
GROUP BY listener_id, d.day, measure, d.day_mean
HAVING count(*) >= 7
   AND abs(d.day_mean - avg(b.day_mean)) > greatest(3 * stddev_samp(b.day_mean), 0.1 * abs(avg(b.day_mean)))
"""

SNAPSHOT_PROFILE_AS_OF = f"""
WITH {FEATURE_LOADS}
SELECT t.loaded_at, count(*) AS track_rows, count(f.loaded_at) AS matched_rows, {MEANS}
FROM top_tracks t ASOF LEFT JOIN feature_loads f ON t.track_id = f.track_id AND t.loaded_at >= f.loaded_at
WHERE t.loaded_at IS NOT NULL
GROUP BY t.loaded_at
"""
