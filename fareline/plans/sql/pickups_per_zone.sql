SELECT y.PULocationID AS pickup_locationid, z.Zone AS zone_name, count(*) AS pickups
FROM yellow_trips y JOIN taxi_zones z ON y.PULocationID = z.LocationID
GROUP BY 1, 2
