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
discovered AS (SELECT path, batch_id, batch_ts FROM parsed WHERE accepted)
SELECT * FROM discovered
