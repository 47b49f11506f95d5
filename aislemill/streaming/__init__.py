"""Structured Streaming jobs that update tables as Parquet files arrive in a landing directory.

Captured data can arrive days late and must not be dropped, so no job uses a watermark. Instead, each
merges its micro-batches into bucketed tables, which makes the result independent of arrival order.
"""
