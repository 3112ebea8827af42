WITH r AS (
  SELECT *, dense_rank() OVER (PARTITION BY pickup_zone ORDER BY p90 DESC) AS rk
  FROM {{_route_p90_groups}} WHERE year = 2019 AND month = 11 AND p90 IS NOT NULL
)
SELECT pickup_zone, pulocationid, dolocationid, dropoff_zone, p90 FROM r WHERE rk = 2
