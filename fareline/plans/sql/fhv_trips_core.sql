WITH known AS (SELECT * FROM {{dim_zones}} WHERE borough <> 'Unknown')
SELECT f.dispatching_base_num, f.pickup_datetime,
  CAST(year(f.pickup_datetime) AS BIGINT) AS year, CAST(month(f.pickup_datetime) AS BIGINT) AS month,
  f.dropoff_datetime, f.pulocationid, f.dolocationid, f.sr_flag, f.affiliated_base_number,
  pz.borough AS pickup_borough, pz.zone AS pickup_zone, dz.borough AS dropoff_borough, dz.zone AS dropoff_zone
FROM {{stage_fhv}} f
JOIN known pz ON f.pulocationid = pz.locationid
JOIN known dz ON f.dolocationid = dz.locationid
