WITH g AS (
  SELECT * FROM {{_green_loaded}}
  WHERE CAST(lpep_pickup_datetime AS DATE) BETWEEN DATE '2019-10-01' AND DATE '2019-10-31'
),
busiest AS (
  SELECT z.Zone AS zone FROM g JOIN taxi_zones z ON g.PULocationID = z.LocationID
  GROUP BY 1 ORDER BY count(*) DESC, zone ASC LIMIT 1
)
SELECT dz.Zone AS dropoff_zone, g.tip_amount
FROM g JOIN taxi_zones pz ON g.PULocationID = pz.LocationID
LEFT JOIN taxi_zones dz ON g.DOLocationID = dz.LocationID
WHERE pz.Zone = (SELECT zone FROM busiest)
ORDER BY g.tip_amount DESC NULLS LAST, dropoff_zone ASC NULLS LAST
LIMIT 1
