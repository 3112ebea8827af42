SELECT g.lpep_pickup_datetime, CAST(g.PULocationID AS BIGINT) AS pulocationid,
  CAST(g.DOLocationID AS BIGINT) AS dolocationid, pz.Zone AS pickup_zone, dz.Zone AS dropoff_zone,
  g.tip_amount, g.total_amount
FROM {{_green_loaded}} g
LEFT JOIN taxi_zones pz ON g.PULocationID = pz.LocationID
LEFT JOIN taxi_zones dz ON g.DOLocationID = dz.LocationID
