"""Structured Streaming versions of the warehouse models and intent scoring,
and merges of new batches into stored tables."""
