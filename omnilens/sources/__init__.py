"""Table readers, parsers, ingest and table-building jobs."""
