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
broken AS (
  SELECT source_file, 'event_id' AS field FROM typed WHERE NOT coalesce(event_id IS NOT NULL, false)
  UNION ALL SELECT source_file, 'event_timestamp' AS field FROM typed WHERE NOT coalesce(event_timestamp IS NOT NULL, false)
  UNION ALL SELECT source_file, 'pickup_zone' AS field FROM typed WHERE NOT coalesce(pickup_zone IS NOT NULL, false)
  UNION ALL SELECT source_file, 'dropoff_zone' AS field FROM typed WHERE NOT coalesce(dropoff_zone IS NOT NULL, false)
  UNION ALL SELECT source_file, 'distance_km' AS field FROM typed WHERE NOT coalesce(distance_km > 0, false)
  UNION ALL SELECT source_file, 'duration_min' AS field FROM typed WHERE NOT coalesce(duration_min > 0, false)
  UNION ALL SELECT source_file, 'fare_inr' AS field FROM typed WHERE NOT coalesce(fare_inr > 0, false)
  UNION ALL SELECT source_file, 'passenger_count' AS field FROM typed WHERE NOT coalesce(passenger_count BETWEEN 1 AND 4, false)
)
SELECT source_file, regexp_replace(regexp_replace(source_file, '^.*/', ''), '\.jsonl$', '') AS batch_id, field, count(*)::BIGINT AS rejected FROM broken GROUP BY source_file, field
