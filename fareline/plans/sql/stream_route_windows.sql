SELECT PULocationID, DOLocationID, time_bucket(INTERVAL 5 MINUTE, lpep_dropoff_datetime) AS window_start,
  time_bucket(INTERVAL 5 MINUTE, lpep_dropoff_datetime) + INTERVAL 5 MINUTE AS window_end,
  CAST(300 AS BIGINT) AS session_duration, count(*) AS trip_count
FROM {{stream_parse_messages}} GROUP BY 1, 2, 3, 4
