"""DataFrame transformations used by the ingest, enrichment and model jobs."""
