SELECT source_file, event_id, event_timestamp, pickup_zone, dropoff_zone, distance_km, duration_min, fare_inr, passenger_count, payment_method, vehicle_type, driver_id, batch_id, raw_line AS corrupt_record FROM trip_events
