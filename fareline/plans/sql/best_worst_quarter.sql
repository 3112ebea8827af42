WITH y AS (SELECT * FROM {{quarterly_revenue_yoy}} WHERE year = 2020 AND quarterly_yoy_growth IS NOT NULL),
b AS (SELECT *, row_number() OVER (PARTITION BY service_type ORDER BY quarterly_yoy_growth DESC, quarter ASC) AS rb,
             row_number() OVER (PARTITION BY service_type ORDER BY quarterly_yoy_growth ASC, quarter ASC) AS rw FROM y)
SELECT best.service_type, best.year_quarter AS best_year_quarter, best.quarterly_yoy_growth AS best_growth,
  worst.year_quarter AS worst_year_quarter, worst.quarterly_yoy_growth AS worst_growth
FROM b best JOIN b worst ON best.service_type = worst.service_type AND best.rb = 1 AND worst.rw = 1
