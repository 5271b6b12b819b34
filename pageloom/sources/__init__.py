"""I/O layer for tables, file systems, HTTP fetching and model endpoints."""
