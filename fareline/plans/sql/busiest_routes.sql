WITH c AS (
  SELECT service_type, pickup_locationid, dropoff_locationid, any_value(pickup_zone) AS pickup_zone,
    any_value(dropoff_zone) AS dropoff_zone, count(*) AS trips
  FROM {{fact_trips}} GROUP BY 1, 2, 3
),
r AS (SELECT *, CAST(row_number() OVER (PARTITION BY service_type ORDER BY trips DESC, pickup_locationid, dropoff_locationid) AS BIGINT) AS position FROM c)
SELECT service_type, position, pickup_locationid, dropoff_locationid, pickup_zone, dropoff_zone, trips
FROM r WHERE position <= 10
