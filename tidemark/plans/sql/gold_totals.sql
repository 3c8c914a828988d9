WITH totals AS (
  SELECT count(*)::BIGINT AS gold_rows,
    CASE WHEN count(*) FILTER (WHERE isnan(total_revenue) OR isinf(total_revenue)) > 0 THEN round(sum(total_revenue), 2)
         ELSE coalesce((sign(CAST(sum(CAST(total_revenue AS DECIMAL(38,6))) * 1000000 AS HUGEINT)) * ((abs(CAST(sum(CAST(total_revenue AS DECIMAL(38,6))) * 1000000 AS HUGEINT)) + 5000) // 10000) / 100.0), 0.0) END AS total_revenue
  FROM gold_snapshot
)
SELECT gold_rows, total_revenue::DOUBLE AS total_revenue FROM totals
