"""Raw tables, CSV landing and export, typed ingest and table publishing."""
