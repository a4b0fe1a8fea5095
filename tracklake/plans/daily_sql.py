"""The result of the orchestrated run in DuckDB SQL. The tests compare the query with it."""

from tracklake.plans.ingest_sql import INGEST_TOP_TRACKS
from tracklake.plans.load_sql import LOAD_TIME
from tracklake.plans.models_sql import STG_TOP_TRACKS

ORCHESTRATED_INGEST_RUN = f"""
{STG_TOP_TRACKS}
UNION ALL
SELECT track_id, track_name, artists_name, popularity, {LOAD_TIME} FROM ({INGEST_TOP_TRACKS})
"""
