"""Whole jobs: the series job, ingest and validation, capture replay and
incremental refresh, plus one function per named query."""
