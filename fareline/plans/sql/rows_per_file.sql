WITH f AS (
  SELECT filename FROM yellow_trips UNION ALL SELECT filename FROM green_trips UNION ALL SELECT filename FROM fhv_trips
)
SELECT filename, count(*) AS rows FROM f WHERE filename LIKE 'yellow_tripdata_2020%' GROUP BY 1
