"""Structured Streaming jobs that keep rating tables and aggregates up to date."""
