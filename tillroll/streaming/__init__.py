"""Incremental jobs: merging late exports into a deduplicated store, and
Structured Streaming versions of the row-level cleaning and the daily
metrics."""
