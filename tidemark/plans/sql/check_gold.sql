WITH totals AS (
  SELECT count(*)::BIGINT AS gold_rows,
    CASE WHEN count(*) FILTER (WHERE isnan(total_revenue) OR isinf(total_revenue)) > 0 THEN round(sum(total_revenue), 2)
         ELSE coalesce((sign(CAST(sum(CAST(total_revenue AS DECIMAL(38,6))) * 1000000 AS HUGEINT)) * ((abs(CAST(sum(CAST(total_revenue AS DECIMAL(38,6))) * 1000000 AS HUGEINT)) + 5000) // 10000) / 100.0), 0.0) END AS total_revenue
  FROM gold_snapshot
)
SELECT reason IS NULL AS passed, reason FROM (SELECT CASE WHEN gold_rows < 1 THEN 'gold has no rows'
  WHEN total_revenue IS NULL OR isnan(total_revenue) THEN 'revenue total is NaN' WHEN isinf(total_revenue) THEN 'revenue total is infinite'
  WHEN total_revenue < 0 THEN 'revenue total is negative' END AS reason FROM totals)
