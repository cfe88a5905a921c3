"""Structured Streaming ingestion and running monthly totals."""
