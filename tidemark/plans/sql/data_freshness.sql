WITH landed AS (
  SELECT timezone('UTC', try_strptime(substr(path, 31, 15), '%Y%m%d_%H%M%S')) AS ts FROM batch_files
  WHERE regexp_full_match(path, 'lake/bronze/trip_events/batch_[0-9]{8}_[0-9]{6}\.jsonl')
),
layers AS (
  SELECT 'bronze' AS layer, max(ts) AS latest FROM landed
  UNION ALL SELECT 'silver', max(event_timestamp) FROM silver_trips
  UNION ALL SELECT 'gold', timezone('UTC', CAST(max(event_date) AS TIMESTAMP)) FROM gold_snapshot
),
aged AS (
  SELECT *, CAST(trunc((epoch_us(TIMESTAMPTZ '2026-04-01 00:00:00+00') - epoch_us(latest)) / 60000000.0) AS BIGINT) AS age_minutes FROM layers
)
SELECT *, coalesce(age_minutes <= 2880, false) AS fresh FROM aged
