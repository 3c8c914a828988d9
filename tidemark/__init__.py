"""tidemark: Bronze -> Silver -> Gold processing of trip events on Spark.

The package turns JSONL batches of raw trip events into typed, validated and
deduplicated Silver rows, daily Gold metrics per pickup zone, and the audit and
attempt ledgers that say what ran and how it ended. Everything is expressed as
DataFrame operators so that Catalyst plans the work and it scales with the data.

Layout:
    functions/  column expressions (typing, dates, rounding, path parsing)
    operators/  DataFrame -> DataFrame operators (quality, dedup, metrics,
                reconciliation, ledger, gates)
    sources/    readers and writers (JSONL landing, partitioned Parquet,
                catalog tables)
    plans/      jobs that compose operators and sinks (ingest, Gold, batch runs)
    streaming/  Structured Streaming ingestion of landed files
"""

__all__ = ["model", "session"]
