"""Typed reads, schema upgrades, event ingest and document sinks."""
