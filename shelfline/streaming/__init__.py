"""Structured Streaming jobs that incrementally update tables as files arrive.

Late data is never dropped, so no job can use a watermark to evict state. Per-row state is therefore kept in
month-partitioned Parquet tables rather than in Spark's state store, where it would grow without bound.
Every micro-batch is idempotent and can be retried after a failure without losing or duplicating rows.

A job's checkpoint is stored in its output directory. Keep or delete the two together.
"""
