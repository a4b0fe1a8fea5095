"""Spark jobs that ingest listeners' ranked track lists, enrich them with audio features and analyse them."""

__version__ = "0.1.0"
