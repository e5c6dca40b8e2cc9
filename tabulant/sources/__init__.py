"""Readers, ingest jobs and catalog writers."""
