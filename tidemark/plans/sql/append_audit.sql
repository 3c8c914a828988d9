SELECT batch_id, bronze_records, valid_records, invalid_records, silver_records, status, processed_at FROM batch_audit
