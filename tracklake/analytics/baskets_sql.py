"""Brute-force DuckDB reference queries that the tests use to verify the basket reports."""

from tracklake.operators.lists_sql import LISTED

TRACKS_LISTED_TOGETHER = f"""
WITH {LISTED},
sized AS (SELECT *, count(*) OVER (PARTITION BY track_id) AS audience FROM listed)
SELECT a.track_id,
       row_number() OVER (PARTITION BY a.track_id ORDER BY count(*) DESC, b.audience, b.track_id)::INT AS position,
       b.track_id AS other_track_id, count(*) AS shared_listeners,
       count(*) * (SELECT count(DISTINCT listener_id) FROM listed) / (a.audience * b.audience) AS lift
FROM sized a JOIN sized b ON a.listener_id = b.listener_id AND a.track_id <> b.track_id
GROUP BY a.track_id, a.audience, b.track_id, b.audience HAVING count(*) >= 3
QUALIFY position <= 10
"""

FREQUENT_TRACK_SETS = f"""
WITH RECURSIVE {LISTED},
baskets AS (SELECT count(DISTINCT listener_id) AS total FROM listed),
held(listener_id, track_ids) AS (
    SELECT DISTINCT listener_id, []::VARCHAR[] FROM listed
    UNION ALL
    SELECT listener_id, list_append(track_ids, track_id) FROM held JOIN listed USING (listener_id)
    WHERE len(track_ids) = 0 OR len(track_ids) < 4 AND track_id > track_ids[-1]
    QUALIFY 50 * count(*) OVER (PARTITION BY track_ids, track_id) >= greatest(250, (SELECT total FROM baskets))
)
SELECT track_ids, len(track_ids)::INT AS set_size, count(*) AS listeners,
       count(*) / (SELECT total FROM baskets) AS support
FROM held WHERE len(track_ids) >= 2 GROUP BY track_ids
"""
