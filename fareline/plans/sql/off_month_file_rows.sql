WITH p AS (
  SELECT *, CAST(regexp_extract(filename, '(\d{4}-\d{2})', 1) || '-01' AS DATE) AS file_month FROM {{_file_pickups}}
)
SELECT filename, regexp_extract(filename, '^(.*)_tripdata', 1) AS service, file_month, count(*) AS rows,
  count(*) FILTER (WHERE pickup_datetime < CAST(file_month AS TIMESTAMP)) AS earlier_rows,
  count(*) FILTER (WHERE pickup_datetime >= CAST(file_month + INTERVAL 1 MONTH AS TIMESTAMP)) AS later_rows
FROM p GROUP BY filename, file_month
