SELECT service_type, year, pickup_borough, count(*) AS trips, sum(total_amount) AS revenue,
  sum(trip_distance) AS miles, CAST(sum(total_amount) AS DOUBLE) / CAST(sum(trip_distance) AS DOUBLE) AS revenue_per_mile
FROM {{fact_trips}} WHERE trip_distance > 0 AND total_amount IS NOT NULL
GROUP BY 1, 2, 3
