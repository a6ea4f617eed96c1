"""Structured Streaming jobs that incrementally update the lake's tables as files arrive.

Corrections must be applied even when they arrive months late, so no watermark could safely evict rows from
Spark's state store. The jobs persist state in the lake's tables instead, and each micro-batch reads only the
affected partitions. Batches are idempotent: a retry completes any pending writes without creating duplicates.
"""
