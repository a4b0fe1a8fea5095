"""DuckDB reference SQL for the API monitoring queries, used to verify them in tests."""

from tracklake.operators.responses_sql import LISTS

API_HEALTH_DAILY = """
WITH calls AS (
    SELECT 'list' AS endpoint, request_id, fetched_at, CASE WHEN error IS NULL THEN status END AS code
    FROM list_responses
    UNION
    SELECT 'features', response_id, fetched_at, CASE WHEN error IS NULL THEN status END FROM feature_responses
)
SELECT endpoint, fetched_at::DATE AS day, count(*) AS calls, count(*) FILTER (code < 400) AS succeeded,
       count(*) FILTER (code IS NULL) AS transport_errors, count(*) FILTER (code = 429) AS throttled,
       count(*) FILTER (code IN (401, 403)) AS denied, count(*) FILTER (code >= 500) AS server_errors,
       count(*) FILTER (code BETWEEN 400 AND 499 AND code NOT IN (401, 403, 429)) AS other_errors,
       (count(*) - succeeded) / count(*) AS failure_rate
FROM calls GROUP BY endpoint, day
"""

PAYLOAD_SCHEMA_DRIFT = f"""
WITH {LISTS},
objects AS (SELECT run_at::DATE AS day, item FROM elements WHERE json_type(item) = 'OBJECT'),
fields AS (SELECT day, unnest(json_keys(item)) AS item_key, unnest(json_type(item, '$.*')) AS type FROM objects)
SELECT day, item_key, item_count, count(type) AS with_key, count(*) FILTER (type = 'NULL') AS with_null
FROM (SELECT day, count(*) AS item_count FROM objects GROUP BY day)
CROSS JOIN (SELECT DISTINCT item_key FROM fields)
LEFT JOIN fields USING (day, item_key)
GROUP BY ALL
"""

LIST_REFETCH_PLAN = f"""
WITH {LISTS},
calls AS (
    SELECT q.*, CASE WHEN a.request_id IS NULL THEN 'no_response' ELSE a.reason END AS outcome,
           status IN (401, 403) OR error = 'token_refused' AS denied,
           max(q.run_at) FILTER (outcome IS NULL) OVER (PARTITION BY q.listener_id, q.time_range) AS last_served_at
    FROM list_requests q LEFT JOIN lists a USING (request_id)
)
SELECT listener_id, time_range, list_limit, count(DISTINCT run_at) OVER wanted AS missed_runs, last_served_at,
       outcome AS reason, CASE WHEN denied THEN 'renew_access' ELSE 'retry' END AS action
FROM calls WHERE last_served_at IS NULL OR run_at > last_served_at
WINDOW wanted AS (PARTITION BY listener_id, time_range)
QUALIFY row_number() OVER (wanted ORDER BY run_at DESC, sent_at DESC, request_id DESC) = 1
"""
