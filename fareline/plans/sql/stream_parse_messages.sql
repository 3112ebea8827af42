SELECT "partition", "offset", lpep_pickup_datetime, lpep_dropoff_datetime, PULocationID, DOLocationID,
  CASE WHEN NOT isnan(pc) AND pc = floor(pc) THEN CAST(pc AS INTEGER) END AS passenger_count,
  trip_distance, tip_amount
FROM {{_parsed_messages}}
WHERE is_obj AND lpep_pickup_datetime IS NOT NULL AND lpep_dropoff_datetime IS NOT NULL
