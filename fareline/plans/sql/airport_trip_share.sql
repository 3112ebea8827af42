WITH z AS (SELECT * FROM {{dim_zones}})
SELECT f.service_type, f.year, f.month, count(*) AS trips,
  count(*) FILTER (WHERE pz.service_zone = 'Airports' OR dz.service_zone = 'Airports') AS airport_trips,
  CAST(count(*) FILTER (WHERE pz.service_zone = 'Airports' OR dz.service_zone = 'Airports') AS DOUBLE) / count(*) AS share
FROM {{fact_trips}} f
LEFT JOIN z pz ON f.pickup_locationid = pz.locationid
LEFT JOIN z dz ON f.dropoff_locationid = dz.locationid
GROUP BY 1, 2, 3
