"""DuckDB reference SQL for the data quality queries, used to verify them in tests."""

from tracklake.schemas import FEATURES, UNIT_FEATURES

_FAILING_ROWS = {
    "top_tracks": {
        "null_track_id": "count(*) - count(track_id)",
        "null_loaded_at": "count(*) - count(loaded_at)",
        "null_popularity": "count(*) - count(popularity)",
        "popularity_range": "count(*) FILTER (popularity NOT BETWEEN 0 AND 100)",
        "repeated_row": "count(*) - (SELECT count(*) FROM (SELECT DISTINCT * FROM top_tracks))",
        "no_features": "(SELECT count(track_id) FROM top_tracks ANTI JOIN audio_features USING (track_id))",
    },
    "audio_features": {
        "null_track_id": "count(*) - count(track_id)",
        "null_loaded_at": "count(*) - count(loaded_at)",
        "null_feature": f"count(*) FILTER ({' OR '.join(f'{name} IS NULL' for name in FEATURES)})",
        "repeated_track": "count(track_id) - count(DISTINCT track_id)",
        "unit_range": f"count(*) FILTER ({' OR '.join(f'{name} NOT BETWEEN 0 AND 1' for name in UNIT_FEATURES)})",
    },
}

SOURCE_QUALITY_CHECKS = " UNION ALL ".join(
    f"SELECT '{table}' AS table_name, '{check}' AS check_name, "
    f"{count_expr} AS failing_rows, count(*) AS total_rows FROM {table}"
    for table, checks in _FAILING_ROWS.items()
    for check, count_expr in checks.items()
)

FEATURE_COVERAGE = """
SELECT loaded_at, count(*) AS track_rows, count(*) FILTER (k >= 1) AS covered_rows,
       count(*) FILTER (k >= 2) AS multiplied_rows, count(*) FILTER (track_id IS NULL) AS null_id_rows,
       sum(greatest(k, 1))::BIGINT AS paired_rows, count(DISTINCT track_id) FILTER (k = 0) AS missing_tracks,
       covered_rows / track_rows AS coverage
FROM (SELECT *, (SELECT count(*) FROM audio_features f WHERE f.track_id = t.track_id) AS k FROM top_tracks t)
GROUP BY loaded_at
"""

MISSED_SNAPSHOT_GAPS = """
WITH present AS (SELECT DISTINCT listener_id, loaded_at::DATE AS day FROM top_tracks WHERE loaded_at IS NOT NULL),
gaps AS (
    SELECT listener_id, day + 1 AS gap_start, lead(day) OVER (PARTITION BY listener_id ORDER BY day) - 1 AS gap_end
    FROM present QUALIFY gap_end >= gap_start
)
SELECT *, (gap_end - gap_start + 1)::INT AS missed_days,
       missed_days - (SELECT count(DISTINCT day)::INT FROM present WHERE day BETWEEN gap_start AND gap_end)
           AS days_without_any_load
FROM gaps
"""

SOURCE_FRESHNESS = """
WITH sources(source, row_count, latest_at) AS (
    SELECT 'list_responses', count(*), max(fetched_at) FROM list_responses
    UNION ALL SELECT 'top_tracks', count(*), max(loaded_at) FROM top_tracks
    UNION ALL SELECT 'feature_responses', count(*), max(fetched_at) FROM feature_responses
    UNION ALL SELECT 'audio_features', count(*), max(loaded_at) FROM audio_features
)
SELECT *, (epoch_us(max(latest_at) OVER ()) - epoch_us(latest_at)) / 3.6e9 AS hours_behind,
       CASE WHEN hours_behind <= 36 THEN 'pass' WHEN hours_behind <= 168 THEN 'warn' ELSE 'fail' END AS status
FROM sources
"""

FEATURE_ID_MISMATCHES = """
WITH uncovered AS (
    SELECT track_id, count(*) AS track_rows FROM top_tracks ANTI JOIN audio_features USING (track_id) GROUP BY track_id
),
unlisted AS (SELECT DISTINCT track_id AS feature_id FROM audio_features ANTI JOIN top_tracks USING (track_id))
SELECT track_id, track_rows, count(*) AS candidates, min(feature_id) AS feature_track_id
FROM uncovered JOIN unlisted ON lower(trim(track_id, ' ')) = lower(trim(feature_id, ' '))
GROUP BY track_id, track_rows
"""
