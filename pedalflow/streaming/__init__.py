"""Structured Streaming jobs: loading and maintaining tables as data arrives.

Every job keeps a Spark streaming checkpoint under its warehouse, so a
restart resumes where the last committed micro-batch ended. Sinks are
``foreachBatch`` writers keyed by the batch id: a batch replayed after a
failure overwrites its own folder instead of appending twice.
"""
