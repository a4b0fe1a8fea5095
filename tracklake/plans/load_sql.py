"""DuckDB reference SQL for loading staged rows with a fixed load timestamp, used to verify the query in tests."""

from tracklake.operators.stage_state_sql import STAGED, track_columns

LOAD_TIME = "TIMESTAMP '2025-03-17 00:00:00'"

STAMP_RUN_TIME = f"WITH {STAGED} SELECT {track_columns(LOAD_TIME)} FROM staged"
