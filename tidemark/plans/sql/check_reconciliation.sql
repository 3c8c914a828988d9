WITH gold AS (
  SELECT event_date, pickup_zone, count(*)::BIGINT AS trip_count,
    (sign(CAST(sum(CAST(fare_inr AS DECIMAL(38,6))) * 1000000 AS HUGEINT)) * ((abs(CAST(sum(CAST(fare_inr AS DECIMAL(38,6))) * 1000000 AS HUGEINT)) + 5000) // 10000) / 100.0) AS total_revenue,
    (sign(CAST(sum(CAST(fare_inr AS DECIMAL(38,6))) * 1000000 AS HUGEINT)) * ((abs(CAST(sum(CAST(fare_inr AS DECIMAL(38,6))) * 1000000 AS HUGEINT)) * 200 + count(fare_inr) * 1000000) // (count(fare_inr) * 2000000)) / 100.0) AS avg_fare,
    (sign(CAST(sum(CAST(distance_km AS DECIMAL(38,6))) * 1000000 AS HUGEINT)) * ((abs(CAST(sum(CAST(distance_km AS DECIMAL(38,6))) * 1000000 AS HUGEINT)) * 200 + count(distance_km) * 1000000) // (count(distance_km) * 2000000)) / 100.0) AS avg_distance_km,
    (sign(CAST(sum(CAST(duration_min AS DECIMAL(38,6))) * 1000000 AS HUGEINT)) * ((abs(CAST(sum(CAST(duration_min AS DECIMAL(38,6))) * 1000000 AS HUGEINT)) * 200 + count(duration_min) * 1000000) // (count(duration_min) * 2000000)) / 100.0) AS avg_duration_min
  FROM silver_trips GROUP BY event_date, pickup_zone
),
e AS (SELECT *, true AS present, count(*) OVER (PARTITION BY event_date, pickup_zone) > 1 AS dup FROM gold),
a AS (SELECT *, true AS present, count(*) OVER (PARTITION BY event_date, pickup_zone) > 1 AS dup FROM gold_snapshot),
joined AS (
  SELECT coalesce(e.event_date, a.event_date) AS event_date, coalesce(e.pickup_zone, a.pickup_zone) AS pickup_zone,
    coalesce(e.present, false) AS in_expected, coalesce(a.present, false) AS in_actual,
    e.trip_count AS expected_trip_count, a.trip_count AS actual_trip_count,
    e.total_revenue AS expected_revenue, a.total_revenue AS actual_revenue,
    e.avg_fare AS expected_avg_fare, a.avg_fare AS actual_avg_fare,
    e.avg_distance_km AS expected_avg_distance_km, a.avg_distance_km AS actual_avg_distance_km,
    e.avg_duration_min AS expected_avg_duration_min, a.avg_duration_min AS actual_avg_duration_min,
    coalesce(e.dup, false) OR coalesce(a.dup, false) AS duplicated
  FROM e FULL OUTER JOIN a ON e.event_date IS NOT DISTINCT FROM a.event_date AND e.pickup_zone IS NOT DISTINCT FROM a.pickup_zone
),
kinds AS (
  SELECT *, CASE WHEN NOT in_actual THEN 'missing' WHEN NOT in_expected THEN 'unexpected' WHEN duplicated THEN 'duplicate'
    WHEN expected_trip_count IS DISTINCT FROM actual_trip_count OR (expected_revenue IS NULL OR actual_revenue IS NULL OR isnan(expected_revenue) OR isnan(actual_revenue) OR round(abs(expected_revenue - actual_revenue), 6) > 0.01) OR (expected_avg_fare IS NULL OR actual_avg_fare IS NULL OR isnan(expected_avg_fare) OR isnan(actual_avg_fare) OR round(abs(expected_avg_fare - actual_avg_fare), 6) > 0.01) OR (expected_avg_distance_km IS NULL OR actual_avg_distance_km IS NULL OR isnan(expected_avg_distance_km) OR isnan(actual_avg_distance_km) OR round(abs(expected_avg_distance_km - actual_avg_distance_km), 6) > 0.01) OR (expected_avg_duration_min IS NULL OR actual_avg_duration_min IS NULL OR isnan(expected_avg_duration_min) OR isnan(actual_avg_duration_min) OR round(abs(expected_avg_duration_min - actual_avg_duration_min), 6) > 0.01) THEN 'different' END AS kind
  FROM joined
),
mismatches AS (SELECT * FROM kinds WHERE kind IS NOT NULL),
summary AS (
  SELECT (SELECT count(*) FROM gold)::BIGINT AS expected_groups, (SELECT count(*) FROM gold_snapshot)::BIGINT AS actual_groups,
    (SELECT count(*) FROM mismatches)::BIGINT AS mismatches
)
SELECT reason IS NULL AS passed, reason FROM (SELECT CASE WHEN expected_groups <= 0 THEN 'silver is empty: no gold groups'
  WHEN mismatches > 0 THEN printf('%d groups mismatch', mismatches) END AS reason FROM summary)
