WITH q AS (
  SELECT service_type, year, quarter, sum(total_amount) AS quarterly_revenues
  FROM {{fact_trips}} GROUP BY 1, 2, 3
)
SELECT c.year, c.quarter, CAST(c.year AS VARCHAR) || '-Q' || CAST(c.quarter AS VARCHAR) AS year_quarter,
  c.service_type, c.quarterly_revenues,
  CASE WHEN CAST(p.quarterly_revenues AS DOUBLE) <> 0
       THEN (CAST(c.quarterly_revenues AS DOUBLE) - CAST(p.quarterly_revenues AS DOUBLE)) / CAST(p.quarterly_revenues AS DOUBLE) END
    AS quarterly_yoy_growth
FROM q c JOIN q p ON c.service_type = p.service_type AND c.year = p.year + 1 AND c.quarter = p.quarter
