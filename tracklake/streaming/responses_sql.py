"""Batch DuckDB reference queries used in tests to verify the final output of the response streaming jobs."""

from tracklake.operators.responses_sql import LISTS

_FAILED = "(error IS NOT NULL OR status IS NULL OR status >= 400)"

STREAM_RESPONSE_INGEST = f"""
WITH {LISTS}
SELECT request_id, list_rank, listener_id, time_range, run_at AS loaded_at,
       track_id, track_name, artists_name, popularity
FROM kept_items
"""

STREAM_FETCH_ERROR_WINDOWS = f"""
WITH placed AS (
    SELECT *, time_bucket(INTERVAL 5 MINUTES, fetched_at) - to_minutes(unnest([0, 5])) AS window_start
    FROM (SELECT DISTINCT * FROM feature_responses)
)
SELECT window_start, window_start + INTERVAL 10 MINUTES AS window_end, count(*) AS calls,
       count(*) FILTER ({_FAILED}) AS failures, count(*) FILTER (status = 429) AS throttled,
       failures / calls AS failure_rate, 2 * failures > calls AS alert
FROM placed GROUP BY window_start
"""

STREAM_FAILURE_EPISODES = f"""
WITH failed AS (
    SELECT *,
        fetched_at > lag(fetched_at) OVER (PARTITION BY listener_id ORDER BY fetched_at) + INTERVAL 36 HOURS AS starts
    FROM (SELECT DISTINCT * FROM list_responses) WHERE {_FAILED}
),
numbered AS (
    SELECT *, count(*) FILTER (starts) OVER (PARTITION BY listener_id ORDER BY fetched_at) AS episode FROM failed
)
SELECT listener_id, min(fetched_at) AS first_failed_at, max(fetched_at) AS last_failed_at,
       count(*) AS failures, count(*) FILTER (status IN (401, 403)) AS denied
FROM numbered GROUP BY listener_id, episode
"""

STREAM_REQUEST_RESPONSE_MATCH = """
SELECT q.request_id, q.listener_id, sent_at,
       CASE WHEN fetched_at IS NULL THEN 'overdue' ELSE 'answered' END AS outcome,
       status, (epoch_us(fetched_at) - epoch_us(sent_at)) // 1000 AS latency_ms
FROM list_requests q LEFT JOIN (SELECT DISTINCT * FROM list_responses) r
  ON q.request_id = r.request_id AND fetched_at BETWEEN sent_at AND sent_at + INTERVAL 10 SECONDS
"""
