"""Structured Streaming forms of the incremental jobs.

Sources are folders of landed Parquet files read with the file stream
source; each micro-batch runs the same DataFrame code as the batch jobs
inside ``foreachBatch``.  Writes are idempotent per micro-batch, so a batch
replayed after a failure (``foreachBatch`` is at-least-once) changes
nothing, and the checkpoint lets a stopped query resume without loss.
"""
