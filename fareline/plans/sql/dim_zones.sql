SELECT CAST(LocationID AS BIGINT) AS locationid, Borough AS borough, Zone AS zone,
  replace(service_zone, 'Boro', 'Green') AS service_zone
FROM taxi_zones
