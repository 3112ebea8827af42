SELECT CAST(lpep_pickup_datetime AS DATE) AS pickup_day, max(trip_distance) AS max_trip_distance
FROM {{_green_loaded}}
WHERE trip_distance IS NOT NULL AND lpep_pickup_datetime IS NOT NULL
GROUP BY 1
ORDER BY max_trip_distance DESC, pickup_day ASC
LIMIT 1
