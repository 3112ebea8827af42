SELECT service_type, CAST(pickup_datetime AS DATE) AS pickup_day, count(*) AS trips,
  sum(total_amount) AS revenue, sum(tip_amount) AS tips, sum(trip_distance) AS distance
FROM {{fact_trips}} GROUP BY 1, 2
