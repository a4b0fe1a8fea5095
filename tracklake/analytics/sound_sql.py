"""The feature statistics in DuckDB SQL. The tests compare the queries with these."""

from tracklake.schemas import NUMERIC_FEATURES

KEY_MODE_MIX = """
SELECT date_trunc('week', t.loaded_at)::DATE AS week_start, key, mode, time_signature, count(*) AS paired_rows,
       count(DISTINCT track_id) AS tracks, count(*) / sum(count(*)) OVER (PARTITION BY week_start) AS share
FROM top_tracks t JOIN audio_features USING (track_id) WHERE t.loaded_at IS NOT NULL
GROUP BY week_start, key, mode, time_signature
"""

FEATURE_CORRELATIONS = f"""
WITH observed AS (
    SELECT track_id, 'popularity' AS measure, popularity::DOUBLE AS value FROM top_tracks
    UNION ALL
    SELECT track_id, unnest({list(NUMERIC_FEATURES)}), unnest([{", ".join(NUMERIC_FEATURES)}]) FROM audio_features
),
means AS (SELECT track_id, measure, avg(value) AS value FROM observed WHERE isfinite(value) GROUP BY ALL),
measures AS (SELECT unnest({["popularity", *NUMERIC_FEATURES]}) AS measure),
paired AS (
    SELECT a.measure AS measure_a, b.measure AS measure_b, a.value AS x, b.value AS y
    FROM means a JOIN means b USING (track_id)
)
SELECT measure_a, measure_b, count(x) AS tracks,
       CASE WHEN max(x) - min(x) > 1e-12 AND max(y) - min(y) > 1e-12 THEN corr(x, y) END AS correlation
FROM (SELECT a.measure AS measure_a, b.measure AS measure_b FROM measures a JOIN measures b ON a.measure < b.measure)
LEFT JOIN paired USING (measure_a, measure_b)
GROUP BY measure_a, measure_b
"""
