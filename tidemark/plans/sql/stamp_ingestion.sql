SELECT source_file, line_no, TIMESTAMPTZ '2026-04-01 00:00:00+00' AS ingestion_timestamp FROM trip_events
