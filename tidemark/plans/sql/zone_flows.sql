SELECT pickup_zone, dropoff_zone, count(*) AS trip_count,
  count(*) / sum(count(*)) OVER (PARTITION BY pickup_zone) AS share,
  CAST(median(duration_min) AS DOUBLE) AS median_duration_min
FROM silver_trips GROUP BY pickup_zone, dropoff_zone
