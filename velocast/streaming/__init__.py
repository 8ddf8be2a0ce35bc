"""Incremental (Structured Streaming) forms of the hourly rollup and the event enrichment."""
