"""Structured Streaming versions of the daily and hourly jobs."""
