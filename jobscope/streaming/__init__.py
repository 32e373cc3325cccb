"""Structured Streaming jobs: the log and ingest jobs run incrementally as files arrive.

All of them read new files from a landing folder with a declared schema, keep
their progress in a checkpoint folder (under the shared folder) and write to
sinks that are safe when a micro-batch is replayed after a failure.
"""
