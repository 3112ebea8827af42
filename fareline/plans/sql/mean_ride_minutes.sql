SELECT avg(CAST(date_diff('minute', date_trunc('minute', trip_pickup_date_time), date_trunc('minute', trip_dropoff_date_time)) AS DOUBLE)) AS avg_minutes
FROM {{_api_rides}} WHERE trip_pickup_date_time IS NOT NULL AND trip_dropoff_date_time IS NOT NULL
