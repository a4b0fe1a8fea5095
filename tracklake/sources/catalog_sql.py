"""DuckDB reference SQL for the source table scan, used to verify the query in tests."""

SOURCE_TABLE_SCAN = "SELECT * FROM top_tracks"
