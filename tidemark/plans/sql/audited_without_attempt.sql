WITH latest_attempt AS (
  SELECT * FROM run_attempts
  QUALIFY row_number() OVER (PARTITION BY batch_id ORDER BY started_at DESC NULLS LAST, attempt_id DESC NULLS LAST) = 1
),
latest_audit AS (
  SELECT * FROM batch_audit
  QUALIFY row_number() OVER (PARTITION BY batch_id ORDER BY processed_at DESC NULLS LAST, status DESC NULLS LAST,
    bronze_records DESC NULLS LAST, valid_records DESC NULLS LAST, invalid_records DESC NULLS LAST, silver_records DESC NULLS LAST) = 1
),
audited_without_attempt AS (
  SELECT batch_id FROM latest_audit WHERE upper(status) IN ('SUCCESS', 'SUCCESS_WITH_REJECTIONS')
    AND batch_id NOT IN (SELECT batch_id FROM run_attempts WHERE batch_id IS NOT NULL)
),
completed AS (
  SELECT batch_id FROM latest_attempt WHERE status IN ('SUCCESS', 'RUNNING')
  UNION SELECT batch_id FROM audited_without_attempt
)
SELECT batch_id FROM audited_without_attempt
