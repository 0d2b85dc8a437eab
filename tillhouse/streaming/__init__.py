"""Structured Streaming jobs that update tables incrementally as files arrive.

Sales and replayed data can arrive arbitrarily late, so no watermark could bound Spark's state store.
State is therefore kept in Parquet tables, and every micro-batch write is idempotent.
"""
