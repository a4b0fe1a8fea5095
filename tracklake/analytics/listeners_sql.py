"""DuckDB reference SQL for the listener summary queries, used to verify them in tests."""

from tracklake.operators.responses_sql import LISTS

LISTENER_TASTE_SUMMARY = """
WITH shares AS (
    SELECT listener_id, artists_name, count(*) / sum(count(*)) OVER (PARTITION BY listener_id) AS share
    FROM top_tracks WHERE artists_name <> '' GROUP BY listener_id, artists_name
),
by_act AS (
    SELECT listener_id, count(*) AS acts, first(artists_name ORDER BY share DESC, artists_name) AS top_act,
           max(share) AS top_act_share, sum(share * share) AS concentration
    FROM shares GROUP BY listener_id
),
by_row AS (
    SELECT listener_id, count(DISTINCT loaded_at) AS lists, count(DISTINCT track_id) AS tracks,
           avg(popularity) AS avg_popularity
    FROM top_tracks GROUP BY listener_id
)
SELECT * REPLACE (coalesce(acts, 0) AS acts) FROM by_row LEFT JOIN by_act USING (listener_id)
"""

TIME_RANGE_OVERLAP = f"""
WITH {LISTS},
latest AS (
    SELECT listener_id, time_range,
           ARRAY(SELECT DISTINCT track_id FROM items i
                 WHERE i.request_id = l.request_id AND list_rank <= 25 AND track_id IS NOT NULL) AS ids
    FROM lists l WHERE json_type(document, '$.items') = 'ARRAY'
    QUALIFY row_number() OVER (PARTITION BY listener_id, time_range ORDER BY fetched_at DESC, request_id DESC) = 1
)
SELECT listener_id, r.time_range, len(s.ids)::INT AS short_tracks, len(r.ids)::INT AS range_tracks,
       len(list_intersect(s.ids, r.ids))::INT AS shared_tracks,
       shared_tracks / nullif(short_tracks + range_tracks - shared_tracks, 0) AS similarity
FROM latest s JOIN latest r USING (listener_id)
WHERE s.time_range = 'short_term' AND r.time_range IN ('medium_term', 'long_term')
"""
