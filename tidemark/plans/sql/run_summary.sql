WITH dated AS (
  SELECT *, CAST(timezone('UTC', started_at) AS DATE) AS run_date,
    (epoch_us(finished_at) - epoch_us(started_at)) / 1e6 AS seconds,
    CASE WHEN status = 'FAILED' THEN split_part(failure_reason, chr(10), 1) END AS line
  FROM run_attempts
),
reasons AS (
  SELECT run_date, line FROM dated WHERE line IS NOT NULL GROUP BY run_date, line
  QUALIFY row_number() OVER (PARTITION BY run_date ORDER BY count(*) DESC, line) = 1
),
days AS (
  SELECT run_date, count(*) AS attempts, count(*) FILTER (status = 'SUCCESS') AS succeeded,
    count(*) FILTER (status = 'FAILED') AS failed, count(*) FILTER (status = 'RUNNING') AS running,
    avg(seconds) AS avg_seconds, max(seconds) AS max_seconds
  FROM dated GROUP BY run_date
)
SELECT days.*, line AS top_failure FROM days LEFT JOIN reasons USING (run_date)
