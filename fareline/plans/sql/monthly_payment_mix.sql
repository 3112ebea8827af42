WITH c AS (SELECT service_type, year, month, payment_type_description, count(*) AS trips FROM {{fact_trips}} GROUP BY 1, 2, 3, 4)
SELECT *, CAST(trips AS DOUBLE) / sum(trips) OVER (PARTITION BY service_type, year, month) AS share FROM c
