"""Structured Streaming jobs: live reports and curated ingest over arriving files.

A stream source is a landing folder of Parquet files (one table); files are picked up
in arrival order.  Every job keeps its progress and operator state in a checkpoint
folder, so a stopped job restarted on the same checkpoint resumes exactly where it
left off.  Repeated deliveries are removed with streaming de-duplication on the record
id, whose state lives in the RocksDB state store.
"""
