"""The parsing of responses in DuckDB SQL. The tests compare the queries with these."""

from tracklake.operators.features_sql import FEATURE_LIST
from tracklake.schemas import FEATURE_TYPES

_DOCUMENT = "CASE WHEN error IS NULL AND status < 400 AND json_valid(body) THEN body END::JSON AS document"

_CALL_FAULTS = """
        WHEN error IS NOT NULL OR status IS NULL THEN 'transport_error'
        WHEN status >= 400 THEN 'http_error'
        WHEN json_type(document) IS DISTINCT FROM 'OBJECT' THEN 'bad_body'"""

LISTS = f"""
list_documents AS (SELECT *, {_DOCUMENT} FROM (SELECT DISTINCT * FROM list_responses)),
elements AS (
    SELECT request_id, listener_id, time_range, run_at, fetched_at,
           unnest(elements) AS item, generate_subscripts(elements, 1)::INT AS list_rank
    FROM (SELECT *, json_extract(document, '$.items[*]') AS elements FROM list_documents)
),
items AS (
    SELECT *, (item ->> 'id') AS track_id, (item ->> 'name') AS track_name,
           (item ->> 'popularity')::BIGINT AS popularity,
           CASE WHEN json_type(item, '$.artists') = 'ARRAY'
                THEN [(artist ->> 'name') FOR artist IN json_extract(item, '$.artists[*]')] END AS credited,
           [name FOR name IN credited IF name IS NOT NULL] AS artists,
           CASE WHEN artists IS NOT NULL THEN coalesce(array_to_string(artists, ', '), '') END AS artists_name,
           NOT list_has_all(coalesce(json_keys(item), []), ['id', 'name', 'popularity'])
               OR credited IS NULL OR len(credited) > len(artists) AS faulty
    FROM elements
),
lists AS (
    SELECT *, CASE {_CALL_FAULTS}
        WHEN NOT list_contains(json_keys(document), 'items') THEN 'empty'
        WHEN json_type(document, '$.items') IS DISTINCT FROM 'ARRAY' THEN 'bad_items'
        WHEN json_array_length(document, '$.items') = 0 THEN 'empty'
        WHEN request_id IN (SELECT request_id FROM items WHERE faulty AND list_rank <= 25) THEN 'bad_items'
    END AS reason
    FROM list_documents
),
kept_items AS (
    SELECT * FROM items WHERE list_rank <= 25 AND request_id IN (SELECT request_id FROM lists WHERE reason IS NULL)
)"""

_BODY_FEATURES = ", ".join(
    f"TRY_CAST(document ->> '{name}' AS {data_type.simpleString()}) AS {name}"
    for name, data_type in FEATURE_TYPES.items()
)

LOOKUPS = f"""
lookups AS (
    SELECT *, {_BODY_FEATURES}, CASE {_CALL_FAULTS} WHEN len(json_keys(document)) = 0 THEN 'empty' END AS reason,
           row_number() OVER (PARTITION BY track_id ORDER BY fetched_at DESC, response_id DESC) AS recency
    FROM (SELECT *, {_DOCUMENT} FROM (SELECT DISTINCT * FROM feature_responses))
)"""

PARSE_JSON_RESPONSES = f"""
WITH {LOOKUPS} SELECT response_id, track_id, fetched_at, {FEATURE_LIST} FROM lookups WHERE reason IS NULL
"""

DROP_FAILED_RESPONSES = f"""
WITH {LOOKUPS} SELECT response_id, track_id, fetched_at, status, body FROM lookups WHERE reason IS NULL
"""

EXPLODE_ITEMS = f"WITH {LISTS} SELECT request_id, list_rank, track_id FROM items"

PROJECT_TRACK_FIELDS = f"""
WITH {LISTS} SELECT request_id, list_rank, artists_name, track_name, track_id, popularity FROM kept_items
"""

JOIN_ARTIST_NAMES = f"""
WITH {LISTS} SELECT DISTINCT track_id, artists_name, len(artists)::INT AS artists FROM items WHERE credited IS NOT NULL
"""

FLATTEN_LIST_ITEMS = f"""
WITH {LISTS}
SELECT request_id, list_rank, listener_id, time_range, run_at, track_id, track_name, popularity, artists, artists_name
FROM items
"""

ARTIST_CREDITS = f"""
WITH {LISTS},
chosen AS (
    SELECT * FROM items WHERE track_id IS NOT NULL AND credited IS NOT NULL
    QUALIFY row_number() OVER (PARTITION BY track_id ORDER BY fetched_at DESC, request_id DESC, list_rank) = 1
)
SELECT * FROM (
    SELECT track_id, generate_subscripts(credited, 1)::INT AS credit_position, unnest(credited) AS artist_name,
           len(artists)::INT AS credit_count
    FROM chosen
) WHERE artist_name IS NOT NULL
"""

INGEST_RUN_REPORT = f"""
WITH {LISTS}
SELECT run_at, CASE WHEN sum(kept) > 0 THEN 'ok' ELSE 'no_tracks' END AS status,
       coalesce(sum(kept), 0)::BIGINT AS records, count(*) AS responses,
       count(*) FILTER (reason IS NULL) AS accepted,
       count(*) FILTER (reason IN ('transport_error', 'http_error', 'bad_body')) AS failed,
       count(*) FILTER (reason = 'empty') AS empty, count(*) FILTER (reason = 'bad_items') AS rejected
FROM lists LEFT JOIN (SELECT request_id, count(*) AS kept FROM kept_items GROUP BY ALL) USING (request_id)
WHERE time_range = 'short_term'
GROUP BY run_at
"""

BATCH_COUNT_GUARD = f"""
SELECT CASE WHEN sum(records) > 0 THEN 'ok' ELSE 'no_tracks' END AS status,
       coalesce(sum(records), 0)::BIGINT AS records,
       count(*) FILTER (records > 0) AS runs_to_land, count(*) FILTER (records = 0) AS empty_runs
FROM ({INGEST_RUN_REPORT})
"""
