"""Structured Streaming ingestion of player results and per-match summaries."""
