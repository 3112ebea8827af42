WITH g AS (SELECT * FROM {{_fare_percentile_groups}})
SELECT f.service_type, f.year, f.month, g.p97, g.p95, g.p90
FROM {{fact_trips}} f
JOIN g ON f.service_type = g.service_type AND f.year IS NOT DISTINCT FROM g.year AND f.month IS NOT DISTINCT FROM g.month
WHERE f.fare_amount > 0 AND f.trip_distance > 0 AND lower(f.payment_type_description) IN ('cash', 'credit card')
