WITH s AS (
  SELECT z.Zone AS zone, sum(g.total_amount) AS total_amount
  FROM {{_green_loaded}} g JOIN taxi_zones z ON g.PULocationID = z.LocationID
  WHERE CAST(g.lpep_pickup_datetime AS DATE) = DATE '2019-10-18'
  GROUP BY 1
  HAVING sum(g.total_amount) > 13000
)
SELECT CAST(row_number() OVER (ORDER BY total_amount DESC, zone ASC) AS BIGINT) AS position, zone, total_amount
FROM s
