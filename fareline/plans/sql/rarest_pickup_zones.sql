WITH c AS (
  SELECT y.PULocationID AS pickup_locationid, z.Zone AS zone_name, count(*) AS frequency
  FROM yellow_trips y JOIN taxi_zones z ON y.PULocationID = z.LocationID
  WHERE y.filename = 'yellow_tripdata_2019-10.parquet'
  GROUP BY 1, 2
)
SELECT CAST(row_number() OVER (ORDER BY frequency ASC, pickup_locationid ASC) AS BIGINT) AS position,
  pickup_locationid, zone_name, frequency
FROM c ORDER BY position LIMIT 5
