"""Structured Streaming jobs that incrementally update lake tables as files arrive.

Each job returns a writer that only needs a trigger and ``start()``. The jobs reuse the batch
operators and produce the same tables regardless of batching, arrival order or restarts. None uses
a watermark, because clinical records can arrive months late and must not be dropped.
"""
