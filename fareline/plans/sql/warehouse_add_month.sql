WITH before AS (
  WITH yellow_trips AS (SELECT * FROM main.yellow_trips WHERE NOT contains(filename, '2021-07')),
  green_trips AS (SELECT * FROM main.green_trips WHERE NOT contains(filename, '2021-07'))
  SELECT * FROM {{monthly_zone_revenue}}
),
after AS (SELECT * FROM {{monthly_zone_revenue}})
SELECT coalesce(a.revenue_zone, b.revenue_zone) AS revenue_zone, coalesce(a.revenue_month, b.revenue_month) AS revenue_month,
  coalesce(a.service_type, b.service_type) AS service_type,
  coalesce(b.total_monthly_trips, 0) AS trips_before, coalesce(a.total_monthly_trips, 0) AS trips_after,
  b.revenue_monthly_total_amount AS revenue_before, a.revenue_monthly_total_amount AS revenue_after
FROM after a
FULL JOIN before b ON a.revenue_zone = b.revenue_zone AND a.revenue_month IS NOT DISTINCT FROM b.revenue_month
  AND a.service_type = b.service_type
WHERE coalesce(a.total_monthly_trips, 0) <> coalesce(b.total_monthly_trips, 0)
  OR a.revenue_monthly_total_amount IS DISTINCT FROM b.revenue_monthly_total_amount
