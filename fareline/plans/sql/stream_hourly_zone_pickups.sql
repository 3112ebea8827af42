SELECT date_trunc('hour', lpep_dropoff_datetime) AS hour_start, PULocationID, count(*) AS trips,
  sum(CASE WHEN NOT isnan(trip_distance) THEN trip_distance END) AS total_distance,
  sum(CASE WHEN NOT isnan(tip_amount) THEN tip_amount END) AS total_tip,
  avg(passenger_count) AS avg_passengers
FROM {{stream_parse_messages}} GROUP BY 1, 2
