WITH gold AS (
  SELECT event_date, pickup_zone, count(*)::BIGINT AS trip_count,
    (sign(CAST(sum(CAST(fare_inr AS DECIMAL(38,6))) * 1000000 AS HUGEINT)) * ((abs(CAST(sum(CAST(fare_inr AS DECIMAL(38,6))) * 1000000 AS HUGEINT)) + 5000) // 10000) / 100.0) AS total_revenue,
    (sign(CAST(sum(CAST(fare_inr AS DECIMAL(38,6))) * 1000000 AS HUGEINT)) * ((abs(CAST(sum(CAST(fare_inr AS DECIMAL(38,6))) * 1000000 AS HUGEINT)) * 200 + count(fare_inr) * 1000000) // (count(fare_inr) * 2000000)) / 100.0) AS avg_fare,
    (sign(CAST(sum(CAST(distance_km AS DECIMAL(38,6))) * 1000000 AS HUGEINT)) * ((abs(CAST(sum(CAST(distance_km AS DECIMAL(38,6))) * 1000000 AS HUGEINT)) * 200 + count(distance_km) * 1000000) // (count(distance_km) * 2000000)) / 100.0) AS avg_distance_km,
    (sign(CAST(sum(CAST(duration_min AS DECIMAL(38,6))) * 1000000 AS HUGEINT)) * ((abs(CAST(sum(CAST(duration_min AS DECIMAL(38,6))) * 1000000 AS HUGEINT)) * 200 + count(duration_min) * 1000000) // (count(duration_min) * 2000000)) / 100.0) AS avg_duration_min
  FROM silver_trips GROUP BY event_date, pickup_zone
)
SELECT * FROM gold
