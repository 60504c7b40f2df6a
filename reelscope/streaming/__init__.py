"""Structured Streaming versions of the market and metric jobs."""
