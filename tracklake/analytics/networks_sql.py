"""Brute-force DuckDB reference SQL for the graph queries, used to verify them in tests."""

from tracklake.analytics.charts_sql import CREDITS
from tracklake.operators.feature_csv_sql import normalise_sql
from tracklake.operators.features_sql import FEATURE_LIST, FEATURES_DESC_ORDER

RECORDING_IDENTITY_GROUPS = f"""
WITH RECURSIVE names AS (
    SELECT DISTINCT track_id, {normalise_sql("track_name")} AS title, {normalise_sql("artists_name")} AS artists
    FROM (SELECT DISTINCT track_id, track_name, artists_name FROM top_tracks WHERE track_id IS NOT NULL)
),
links AS (SELECT DISTINCT a.track_id AS other, b.track_id AS onward FROM names a JOIN names b USING (title, artists)),
reached(track_id, other) AS (
    SELECT track_id, track_id FROM names
    UNION
    SELECT track_id, onward FROM reached JOIN links USING (other)
)
SELECT track_id, min(other) AS recording_id, count(*) AS group_size FROM reached GROUP BY track_id
"""

RECORDING_SHARED_FEATURES = f"""
WITH recordings AS ({RECORDING_IDENTITY_GROUPS}),
donors AS (
    SELECT recording_id, track_id AS donor_id, {FEATURE_LIST}, loaded_at
    FROM audio_features JOIN recordings USING (track_id)
    QUALIFY 1 = row_number() OVER (
        PARTITION BY recording_id ORDER BY loaded_at DESC NULLS LAST, track_id DESC, {FEATURES_DESC_ORDER}
    )
)
SELECT track_id, donors.* FROM recordings ANTI JOIN audio_features USING (track_id) JOIN donors USING (recording_id)
"""

ARTIST_COLLABORATION_RANK = f"""
WITH RECURSIVE {CREDITS},
members AS (SELECT DISTINCT artists_name, artist_name FROM credits),
links AS (
    SELECT DISTINCT a.artist_name, b.artist_name AS neighbour
    FROM members a JOIN members b USING (artists_name) WHERE a.artist_name <> b.artist_name
),
artists AS (SELECT count(DISTINCT artist_name) AS n FROM links),
scores(artist_name, collaborators, score, step) AS (
    SELECT artist_name, count(*), 1 / (SELECT n FROM artists), 0 FROM links GROUP BY artist_name
    UNION ALL
    SELECT neighbour, count(*), 0.15 / (SELECT n FROM artists) + 0.85 * sum(score / collaborators), step + 1
    FROM scores JOIN links USING (artist_name) WHERE step < 20 GROUP BY neighbour, step
)
SELECT artist_name, collaborators, score FROM scores WHERE step = 20
"""
