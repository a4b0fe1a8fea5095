"""Readers and writers for source directories, lake tables, the stage, CSV files, a SQL warehouse and the API."""
