SELECT event_date, pickup_zone, trip_count, total_revenue, avg_fare, avg_distance_km, avg_duration_min FROM gold_snapshot
