SELECT service_type, CAST(isodow(pickup_datetime) AS BIGINT) AS weekday, CAST(hour(pickup_datetime) AS BIGINT) AS hour,
  count(*) AS trips,
  quantile_cont(CAST(date_diff('second', pickup_datetime, dropoff_datetime) AS DOUBLE) / 60.0, 0.5) AS median_minutes
FROM {{fact_trips}} GROUP BY 1, 2, 3
