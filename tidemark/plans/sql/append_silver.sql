SELECT event_id, event_timestamp, pickup_zone, dropoff_zone, distance_km, duration_min, fare_inr, passenger_count, payment_method, vehicle_type, driver_id, batch_id, ingestion_timestamp, event_date FROM silver_trips
