WITH parts AS (
  SELECT path, substr(path, 25) AS rest,
    regexp_replace(substr(path, 25), '\.jsonl$', '') AS stem
  FROM batch_files
),
checked AS (
  SELECT path, stem,
    timezone('UTC', try_strptime(substr(stem, 7, 15), '%Y%m%d_%H%M%S')) AS ts,
    CASE WHEN NOT coalesce(starts_with(path, 'lake/bronze/trip_events/'), false) THEN 'prefix: path does not start with the landing prefix'
         WHEN contains(rest, '/') THEN 'nested: file is in a sub-folder of the landing folder'
         WHEN NOT ends_with(rest, '.jsonl') THEN 'extension: file name does not end with ''.jsonl'''
         WHEN NOT starts_with(stem, 'batch_') THEN 'stem_prefix: file name does not start with ''batch_'''
         WHEN NOT regexp_full_match(stem, 'batch_[0-9]{8}_[0-9]{6}') THEN 'stem_format: file name is not batch_YYYYMMDD_HHMMSS'
         WHEN try_strptime(substr(stem, 7, 15), '%Y%m%d_%H%M%S') IS NULL THEN 'timestamp: batch time is not a real date and time'
    END AS error
  FROM parts
),
parsed AS (
  SELECT path, CASE WHEN error IS NULL THEN stem END AS batch_id,
    CASE WHEN error IS NULL THEN ts END AS batch_ts, error IS NULL AS accepted, error
  FROM checked
),
discovered AS (SELECT path, batch_id, batch_ts FROM parsed WHERE accepted),
latest_attempt AS (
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
pending AS (SELECT path, batch_id, batch_ts FROM discovered WHERE batch_id NOT IN (SELECT batch_id FROM completed WHERE batch_id IS NOT NULL)),
stale AS (
  SELECT batch_id, attempt_id, started_at, ((epoch_us(TIMESTAMPTZ '2026-04-01 00:00:00+00') - epoch_us(started_at)) // 60000000)::BIGINT AS age_minutes
  FROM latest_attempt WHERE status = 'RUNNING' AND ((epoch_us(TIMESTAMPTZ '2026-04-01 00:00:00+00') - epoch_us(started_at)) // 60000000) > 120
),
check_audit AS (
  SELECT b.batch_id, r.reason IS NULL AS passed, r.reason FROM (SELECT DISTINCT batch_id FROM run_attempts) b
  LEFT JOIN (SELECT b2.batch_id, CASE WHEN la.batch_id IS NULL THEN 'missing'
         WHEN NOT coalesce(upper(la.status) IN ('SUCCESS', 'SUCCESS_WITH_REJECTIONS'), false) THEN 'status'
         WHEN coalesce(least(la.bronze_records, la.valid_records, la.invalid_records, la.silver_records) < 0, false) THEN 'negative'
         WHEN coalesce(la.bronze_records <> la.valid_records + la.invalid_records, false) THEN 'unbalanced'
         WHEN coalesce(la.silver_records > la.valid_records, false) THEN 'silver_exceeds_valid' END AS reason FROM (SELECT DISTINCT batch_id FROM run_attempts) b2
             LEFT JOIN latest_audit la ON la.batch_id = b2.batch_id) r ON r.batch_id = b.batch_id
),
ids AS (
  SELECT batch_id FROM run_attempts UNION SELECT batch_id FROM batch_audit UNION SELECT batch_id FROM discovered
)
SELECT i.batch_id,
  (SELECT count(*) FROM run_attempts r WHERE r.batch_id = i.batch_id)::BIGINT AS attempts,
  (SELECT status FROM latest_attempt l WHERE l.batch_id = i.batch_id) AS latest_attempt_status,
  (SELECT status FROM latest_audit l WHERE l.batch_id = i.batch_id) AS latest_audit_status,
  i.batch_id IN (SELECT batch_id FROM stale) AS stale,
  (SELECT reason FROM check_audit c WHERE c.batch_id = i.batch_id) AS audit_reason,
  i.batch_id IN (SELECT batch_id FROM discovered) AS landed,
  i.batch_id IN (SELECT batch_id FROM pending) AS pending
FROM ids i
