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
),
check_audit AS (
  SELECT b.batch_id, r.reason IS NULL AS passed, r.reason FROM (SELECT DISTINCT batch_id FROM run_attempts) b
  LEFT JOIN (SELECT b2.batch_id, CASE WHEN la.batch_id IS NULL THEN 'missing'
         WHEN NOT coalesce(upper(la.status) IN ('SUCCESS', 'SUCCESS_WITH_REJECTIONS'), false) THEN 'status'
         WHEN coalesce(least(la.bronze_records, la.valid_records, la.invalid_records, la.silver_records) < 0, false) THEN 'negative'
         WHEN coalesce(la.bronze_records <> la.valid_records + la.invalid_records, false) THEN 'unbalanced'
         WHEN coalesce(la.silver_records > la.valid_records, false) THEN 'silver_exceeds_valid' END AS reason FROM (SELECT DISTINCT batch_id FROM run_attempts) b2
             LEFT JOIN latest_audit la ON la.batch_id = b2.batch_id) r ON r.batch_id = b.batch_id
)
SELECT * FROM check_audit
