"""Structured Streaming forms of the ingest and stateful operators.

Every stream writes through a sink that is exactly-once across restarts: either
Spark's file sink (its commit log skips a batch that was already written) or a
``foreachBatch`` writer that puts batch ``n`` into its own folder and overwrites
that folder when the batch is replayed after a failure.
"""
