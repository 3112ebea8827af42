WITH g AS (SELECT * FROM {{_route_p90_groups}})
SELECT f.year, f.month, f.pulocationid, f.dolocationid, f.pickup_zone, f.dropoff_zone, g.p90
FROM {{fhv_trips_core}} f
JOIN g ON f.year IS NOT DISTINCT FROM g.year AND f.month IS NOT DISTINCT FROM g.month
  AND f.pulocationid = g.pulocationid AND f.dolocationid = g.dolocationid
