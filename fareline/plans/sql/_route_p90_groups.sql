SELECT year, month, pulocationid, dolocationid, pickup_zone, dropoff_zone,
  quantile_cont(CAST(date_diff('second', pickup_datetime, dropoff_datetime) AS DOUBLE), 0.9) AS p90
FROM {{fhv_trips_core}}
GROUP BY 1, 2, 3, 4, 5, 6
