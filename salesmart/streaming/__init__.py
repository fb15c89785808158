"""Structured Streaming jobs over the late-arriving feeds: header upsert, running daily
totals, line-channel dedup and the incremental warehouse refresh."""
