"""Structured Streaming jobs: live cart state, impression ingestion, request serving."""
