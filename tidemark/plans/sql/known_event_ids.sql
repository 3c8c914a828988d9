SELECT DISTINCT event_id FROM silver_trips
