WITH ids AS (
  SELECT 'Green' AS service_type, 'pickup_locationid' AS column_name, pickup_locationid AS locationid FROM {{stage_green}}
  UNION ALL SELECT 'Green', 'dropoff_locationid', dropoff_locationid FROM {{stage_green}}
  UNION ALL SELECT 'Yellow', 'pickup_locationid', pickup_locationid FROM {{stage_yellow}}
  UNION ALL SELECT 'Yellow', 'dropoff_locationid', dropoff_locationid FROM {{stage_yellow}}
)
SELECT service_type, column_name, locationid, count(*) AS violations FROM ids
WHERE locationid IS NOT NULL AND locationid NOT IN (SELECT LocationID FROM taxi_zones)
GROUP BY 1, 2, 3
