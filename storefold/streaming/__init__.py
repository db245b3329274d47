"""Structured Streaming ingestion of landing folders.

Each stream is a file source with a checkpoint, processed with
``foreachBatch``: every micro-batch runs the same validation and landing as a
batch ingestion run, with a run id derived from the batch id. A batch that is
replayed after a failure rewrites its own run folder, so output is exactly
once. There is no event-time watermark: late rows are never dropped.
"""
