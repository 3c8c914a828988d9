WITH typed AS (
  SELECT source_file, line_no, event_id,
    CASE WHEN regexp_full_match(event_timestamp, '[0-9]{4}-[0-9]{2}-[0-9]{2}[T ][0-9]{2}:[0-9]{2}:[0-9]{2}(\.[0-9]{1,9})?(Z|[+-][0-9]{2}:[0-9]{2})?') THEN TRY_CAST(CASE WHEN regexp_matches(event_timestamp, '(Z|[+-][0-9]{2}:[0-9]{2})$') THEN event_timestamp ELSE event_timestamp || 'Z' END AS TIMESTAMPTZ) END AS event_timestamp,
    pickup_zone, dropoff_zone,
    CASE WHEN regexp_full_match(distance_km, '[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]+)?') AND isfinite(TRY_CAST(distance_km AS DOUBLE)) THEN TRY_CAST(distance_km AS DOUBLE) END AS distance_km,
    TRY_CAST(trunc(CASE WHEN regexp_full_match(duration_min, '[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]+)?') AND isfinite(TRY_CAST(duration_min AS DOUBLE)) THEN TRY_CAST(duration_min AS DOUBLE) END) AS INTEGER) AS duration_min,
    CASE WHEN regexp_full_match(fare_inr, '[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]+)?') AND isfinite(TRY_CAST(fare_inr AS DOUBLE)) THEN TRY_CAST(fare_inr AS DOUBLE) END AS fare_inr,
    TRY_CAST(trunc(CASE WHEN regexp_full_match(passenger_count, '[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]+)?') AND isfinite(TRY_CAST(passenger_count AS DOUBLE)) THEN TRY_CAST(passenger_count AS DOUBLE) END) AS INTEGER) AS passenger_count,
    payment_method, vehicle_type, driver_id, batch_id, raw_line
  FROM trip_events
),
classified AS (
  SELECT *, COALESCE(event_id IS NOT NULL AND event_timestamp IS NOT NULL AND pickup_zone IS NOT NULL
    AND dropoff_zone IS NOT NULL AND distance_km > 0 AND duration_min > 0 AND fare_inr > 0
    AND passenger_count BETWEEN 1 AND 4, false) AS is_valid
  FROM typed
),
dedup AS (
  SELECT source_file, line_no, event_id, event_timestamp, pickup_zone, dropoff_zone, distance_km, duration_min, fare_inr, passenger_count, payment_method, vehicle_type, driver_id, batch_id FROM classified WHERE is_valid
  QUALIFY row_number() OVER (PARTITION BY source_file, event_id ORDER BY event_timestamp, line_no) = 1
),
v AS (SELECT * FROM classified WHERE is_valid),
grouped AS (
  SELECT event_id, count(*)::BIGINT AS copies, count(DISTINCT source_file)::BIGINT AS files,
    event_id IN (SELECT event_id FROM silver_trips WHERE event_id IS NOT NULL) AS in_silver,
    (count(DISTINCT event_timestamp) > 1 OR (count(event_timestamp) > 0 AND count(event_timestamp) < count(*)) OR count(DISTINCT pickup_zone) > 1 OR (count(pickup_zone) > 0 AND count(pickup_zone) < count(*)) OR count(DISTINCT dropoff_zone) > 1 OR (count(dropoff_zone) > 0 AND count(dropoff_zone) < count(*)) OR count(DISTINCT distance_km) > 1 OR (count(distance_km) > 0 AND count(distance_km) < count(*)) OR count(DISTINCT duration_min) > 1 OR (count(duration_min) > 0 AND count(duration_min) < count(*)) OR count(DISTINCT fare_inr) > 1 OR (count(fare_inr) > 0 AND count(fare_inr) < count(*)) OR count(DISTINCT passenger_count) > 1 OR (count(passenger_count) > 0 AND count(passenger_count) < count(*)) OR count(DISTINCT payment_method) > 1 OR (count(payment_method) > 0 AND count(payment_method) < count(*)) OR count(DISTINCT vehicle_type) > 1 OR (count(vehicle_type) > 0 AND count(vehicle_type) < count(*)) OR count(DISTINCT driver_id) > 1 OR (count(driver_id) > 0 AND count(driver_id) < count(*))) AS conflicting
  FROM v GROUP BY event_id
)
SELECT event_id, copies, files, coalesce(in_silver, false) AS in_silver, conflicting FROM grouped WHERE copies > 1 OR (copies = 1 AND in_silver)
