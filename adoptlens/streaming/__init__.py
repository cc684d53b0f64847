"""Structured Streaming and incremental versions of the rollups."""
