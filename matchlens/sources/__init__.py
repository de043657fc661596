"""Readers and writers: declared-schema tables, CSV, snapshots and curation."""
