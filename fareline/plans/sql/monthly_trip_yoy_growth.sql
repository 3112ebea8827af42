WITH c AS (SELECT service_type, year, month, count(*) AS trips FROM {{fact_trips}} GROUP BY 1, 2, 3)
SELECT c.service_type, c.year, c.month, c.trips, p.trips AS prior_trips,
  CASE WHEN p.trips <> 0 THEN (CAST(c.trips AS DOUBLE) - p.trips) / p.trips END AS growth
FROM c LEFT JOIN c p ON c.service_type = p.service_type AND c.year = p.year + 1 AND c.month = p.month
