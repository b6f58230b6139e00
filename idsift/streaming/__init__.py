"""Structured Streaming jobs over arriving edges and requests.

Sources are folders where Parquet files land; sinks are exactly-once: every micro-batch is
written to its own folder, keyed by the batch id, and a replayed batch overwrites its
folder. Progress and operator state live in the query's checkpoint folder, so a stopped
query restarted with the same checkpoint neither loses nor repeats rows.
"""
