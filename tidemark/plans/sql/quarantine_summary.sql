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
)
SELECT regexp_replace(regexp_replace(source_file, '^.*/', ''), '\.jsonl$', '') AS quarantine_batch,
  CAST(timezone('UTC', event_timestamp) AS DATE) AS event_date, count(*) AS rejected_lines,
  count(*) FILTER (NOT coalesce(event_id IS NOT NULL, false)) AS bad_event_id,
  count(*) FILTER (NOT coalesce(event_timestamp IS NOT NULL, false)) AS bad_event_timestamp,
  count(*) FILTER (NOT coalesce(pickup_zone IS NOT NULL, false)) AS bad_pickup_zone,
  count(*) FILTER (NOT coalesce(dropoff_zone IS NOT NULL, false)) AS bad_dropoff_zone,
  count(*) FILTER (NOT coalesce(distance_km > 0, false)) AS bad_distance_km,
  count(*) FILTER (NOT coalesce(duration_min > 0, false)) AS bad_duration_min,
  count(*) FILTER (NOT coalesce(fare_inr > 0, false)) AS bad_fare_inr,
  count(*) FILTER (NOT coalesce(passenger_count BETWEEN 1 AND 4, false)) AS bad_passenger_count
FROM classified WHERE NOT is_valid GROUP BY 1, 2
