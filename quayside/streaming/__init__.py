"""Structured Streaming forms of the publishing jobs.

Sources are folders that receive file drops, read with a declared schema.
Progress lives in a checkpoint folder, so a stopped query restarts where it
left off and a run with no new files writes nothing. Sinks are catalog
tables written from ``foreachBatch``; every batch write is idempotent, so a
batch replayed after a failure changes nothing.
"""
