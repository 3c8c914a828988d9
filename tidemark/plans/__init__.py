"""Jobs composing operators and sinks: ingest, Gold, reconciliation, batch runs."""
