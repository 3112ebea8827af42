WITH d AS (
  SELECT (epoch(tpep_dropoff_datetime) - epoch(tpep_pickup_datetime)) / 3600.0 AS hour_difference
  FROM yellow_trips WHERE filename = 'yellow_tripdata_2019-10.parquet'
)
SELECT CAST(row_number() OVER (ORDER BY hour_difference DESC) AS BIGINT) AS position, hour_difference
FROM d WHERE hour_difference IS NOT NULL
ORDER BY hour_difference DESC LIMIT 5
