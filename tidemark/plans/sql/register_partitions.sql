SELECT DISTINCT 'event_date=' || strftime(event_date, '%Y-%m-%d') AS partition FROM silver_trips
