SELECT service_type, year, month,
  quantile_cont(CAST(fare_amount AS DOUBLE), 0.97) AS p97,
  quantile_cont(CAST(fare_amount AS DOUBLE), 0.95) AS p95,
  quantile_cont(CAST(fare_amount AS DOUBLE), 0.90) AS p90
FROM {{fact_trips}}
WHERE fare_amount > 0 AND trip_distance > 0 AND lower(payment_type_description) IN ('cash', 'credit card')
GROUP BY 1, 2, 3
