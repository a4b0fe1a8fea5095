"""DuckDB reference SQL for the list and track history queries, used to verify them in tests."""

from tracklake.operators.lists_sql import IDENTIFIED

_CHANGES = f"""{IDENTIFIED},
entries AS (SELECT listener_id, loaded_at, track_id, min(list_rank) AS list_rank FROM identified GROUP BY ALL),
lists AS (
    SELECT listener_id, loaded_at,
           lag(loaded_at) OVER (PARTITION BY listener_id ORDER BY loaded_at) AS previous_loaded_at
    FROM entries GROUP BY listener_id, loaded_at
),
previous AS (
    SELECT l.listener_id, l.loaded_at, track_id, list_rank AS previous_rank
    FROM lists l JOIN entries e ON e.listener_id = l.listener_id AND e.loaded_at = l.previous_loaded_at
),
changes AS (
    SELECT listener_id, loaded_at, track_id, list_rank, previous_rank
    FROM entries FULL JOIN previous USING (listener_id, loaded_at, track_id)
)"""

RANK_MOVEMENTS = f"""
WITH {_CHANGES}
SELECT *, CASE WHEN list_rank IS NULL THEN 'dropped' WHEN list_rank < previous_rank THEN 'up'
               WHEN list_rank > previous_rank THEN 'down' WHEN list_rank = previous_rank THEN 'same'
               WHEN loaded_at > min(loaded_at) OVER (PARTITION BY listener_id, track_id) THEN 'returned'
               ELSE 'new' END AS movement
FROM changes
"""

LIST_TURNOVER = f"""
WITH {_CHANGES}
SELECT listener_id, loaded_at, previous_loaded_at,
       count(list_rank + previous_rank) AS kept, count(*) FILTER (previous_rank IS NULL) AS added,
       count(*) FILTER (list_rank IS NULL) AS removed, count(*) FILTER (list_rank <> previous_rank) AS moved,
       kept / count(*) AS similarity, added + removed + moved = 0 AS unchanged
FROM changes JOIN lists USING (listener_id, loaded_at) WHERE previous_loaded_at IS NOT NULL
GROUP BY listener_id, loaded_at, previous_loaded_at
"""

TRACK_STREAKS = f"""
WITH {_CHANGES},
numbered AS (
    SELECT *, max(loaded_at) OVER (PARTITION BY listener_id) AS latest,
           count(*) FILTER (previous_rank IS NULL)
               OVER (PARTITION BY listener_id, track_id ORDER BY loaded_at) AS streak
    FROM changes WHERE list_rank IS NOT NULL
)
SELECT listener_id, track_id, min(loaded_at) AS first_loaded_at, max(loaded_at) AS last_loaded_at,
       count(*) AS lists, min(list_rank) AS best_rank, bool_or(loaded_at = latest) AS ongoing
FROM numbered GROUP BY listener_id, track_id, streak
"""

TRACK_RETENTION = f"""
WITH {IDENTIFIED},
weeks AS (SELECT DISTINCT listener_id, track_id, week_start, true AS retained FROM identified),
cohorts AS (
    SELECT listener_id, track_id, min(week_start) AS cohort_week,
           count(*) OVER (PARTITION BY min(week_start)) AS cohort_pairs
    FROM weeks GROUP BY listener_id, track_id
)
SELECT cohort_week, ((week_start - cohort_week) // 7)::INT AS weeks_later, cohort_pairs,
       count(*) AS observed_pairs, count(retained) AS retained_pairs, count(retained) / count(*) AS retention
FROM cohorts JOIN (SELECT DISTINCT listener_id, week_start FROM weeks) USING (listener_id)
LEFT JOIN weeks USING (listener_id, track_id, week_start)
WHERE week_start >= cohort_week GROUP BY ALL
"""

POPULARITY_HISTORY = f"""
WITH {IDENTIFIED},
days AS (SELECT track_id, day, max(popularity) AS popularity FROM identified WHERE popularity IS NOT NULL GROUP BY ALL),
numbered AS (
    SELECT *, row_number() OVER (PARTITION BY track_id ORDER BY day)
            - row_number() OVER (PARTITION BY track_id, popularity ORDER BY day) AS period
    FROM days
),
periods AS (
    SELECT track_id, popularity, period, min(day) AS valid_from, count(*) AS days_seen FROM numbered GROUP BY ALL
)
SELECT track_id, valid_from, lead(valid_from) OVER track AS valid_to, popularity,
       popularity - lag(popularity) OVER track AS step, days_seen
FROM periods WINDOW track AS (PARTITION BY track_id ORDER BY valid_from)
"""
