"""Jobs that modify stored tables: setup, ingest, merge, gold load, quality checks and repairs."""
