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
new_rows AS (
  SELECT source_file, event_id, event_timestamp, pickup_zone, dropoff_zone, distance_km, duration_min, fare_inr, passenger_count, payment_method, vehicle_type, driver_id, batch_id, TIMESTAMPTZ '2026-04-01 00:00:00+00' AS ingestion_timestamp, CAST(timezone('UTC', event_timestamp) AS DATE) AS event_date
  FROM dedup WHERE event_id NOT IN (SELECT event_id FROM silver_trips WHERE event_id IS NOT NULL)
),
counts AS (
  SELECT c.source_file, regexp_replace(regexp_replace(c.source_file, '^.*/', ''), '\.jsonl$', '') AS batch_id, count(*)::BIGINT AS bronze_records,
    count(*) FILTER (WHERE is_valid)::BIGINT AS valid_records, count(*) FILTER (WHERE NOT is_valid)::BIGINT AS invalid_records,
    coalesce(any_value(d.n), 0)::BIGINT AS dedup_records, coalesce(any_value(nw.n), 0)::BIGINT AS new_records
  FROM classified c
  LEFT JOIN (SELECT source_file, count(*) AS n FROM dedup GROUP BY source_file) d ON d.source_file = c.source_file
  LEFT JOIN (SELECT source_file, count(*) AS n FROM new_rows GROUP BY source_file) nw ON nw.source_file = c.source_file
  GROUP BY c.source_file
)
SELECT batch_id, bronze_records, valid_records, invalid_records, dedup_records AS silver_records,
  CASE WHEN invalid_records = 0 THEN 'SUCCESS' ELSE 'SUCCESS_WITH_REJECTIONS' END AS status, TIMESTAMPTZ '2026-04-01 00:00:00+00' AS processed_at FROM counts
