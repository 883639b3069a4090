"""Readers and writers: Parquet tables, tolerant CSV, report lines, landed
sensor JSON, JDBC, fallbacks and idempotent sinks."""
