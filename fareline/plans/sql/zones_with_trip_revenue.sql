WITH d AS (
  SELECT PULocationID, count(*) AS trips, sum(total_amount) AS revenue
  FROM {{_green_loaded}} WHERE CAST(lpep_pickup_datetime AS DATE) = DATE '2019-10-18'
  GROUP BY 1
)
SELECT z.LocationID AS locationid, z.Zone AS zone, CAST(coalesce(d.trips, 0) AS BIGINT) AS trips, d.revenue
FROM taxi_zones z LEFT JOIN d ON d.PULocationID = z.LocationID
