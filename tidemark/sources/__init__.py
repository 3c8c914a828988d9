"""Readers and writers: JSONL landing files, partitioned Parquet, catalog tables."""
