SELECT 'Green' AS service_type, payment_type, count(*) AS rows FROM {{stage_green}}
WHERE payment_type IS NOT NULL AND payment_type NOT IN (1, 2, 3, 4, 5, 6) GROUP BY 1, 2
UNION ALL
SELECT 'Yellow', payment_type, count(*) FROM {{stage_yellow}}
WHERE payment_type IS NOT NULL AND payment_type NOT IN (1, 2, 3, 4, 5, 6) GROUP BY 1, 2
