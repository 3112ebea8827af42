SELECT 'stg_green_tripdata' AS table_name, 'error' AS dropoff_severity,
  (SELECT count(*) FROM (SELECT tripid FROM {{stage_green}} WHERE tripid IS NOT NULL GROUP BY 1 HAVING count(*) > 1)) AS uniq,
  (SELECT count(*) FROM {{stage_green}} WHERE tripid IS NULL) AS not_null,
  (SELECT count(*) FROM {{stage_green}} WHERE pickup_locationid IS NOT NULL AND pickup_locationid NOT IN (SELECT LocationID FROM taxi_zones)) AS pu,
  (SELECT count(*) FROM {{stage_green}} WHERE dropoff_locationid IS NOT NULL AND dropoff_locationid NOT IN (SELECT LocationID FROM taxi_zones)) AS do_,
  (SELECT count(DISTINCT payment_type) FROM {{stage_green}} WHERE payment_type NOT IN (1, 2, 3, 4, 5, 6)) AS pay
UNION ALL
SELECT 'stg_yellow_tripdata', 'warn',
  (SELECT count(*) FROM (SELECT tripid FROM {{stage_yellow}} WHERE tripid IS NOT NULL GROUP BY 1 HAVING count(*) > 1)),
  (SELECT count(*) FROM {{stage_yellow}} WHERE tripid IS NULL),
  (SELECT count(*) FROM {{stage_yellow}} WHERE pickup_locationid IS NOT NULL AND pickup_locationid NOT IN (SELECT LocationID FROM taxi_zones)),
  (SELECT count(*) FROM {{stage_yellow}} WHERE dropoff_locationid IS NOT NULL AND dropoff_locationid NOT IN (SELECT LocationID FROM taxi_zones)),
  (SELECT count(DISTINCT payment_type) FROM {{stage_yellow}} WHERE payment_type NOT IN (1, 2, 3, 4, 5, 6))
