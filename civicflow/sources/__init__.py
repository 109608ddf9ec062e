"""Data sources and sinks: feed schemas, tables, message logs and scratch storage."""
