WITH f AS (
  SELECT 'yellow' AS service_type, filename FROM yellow_trips
  UNION ALL SELECT 'green', filename FROM green_trips
),
m AS (SELECT service_type, regexp_extract(filename, '(\d{4}-\d{2})', 1) AS source_month, filename FROM f)
SELECT service_type, source_month, count(*) AS rows FROM m
WHERE source_month BETWEEN '2021-01' AND '2021-07'
  AND filename = service_type || '_tripdata_' || source_month || CASE service_type WHEN 'yellow' THEN '.parquet' ELSE '.csv' END
GROUP BY 1, 2
