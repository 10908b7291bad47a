"""Incremental versions of the jobs, on Structured Streaming.

Facts are read as file streams; the dimension tables are static frames.  For
aggregates every micro-batch stores what it adds, and rows delivered twice
change nothing.  Row-level outputs drop them by keyed deduplication (the state
lives in the checkpoint, so this holds across restarts) and use the
exactly-once file sink.
"""
