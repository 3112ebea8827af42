WITH e(table_name, pattern, expected_rows, actual_rows) AS (
  SELECT 'green_trips', CAST(NULL AS VARCHAR), CAST(7778101 AS BIGINT), (SELECT count(*) FROM green_trips)
  UNION ALL SELECT 'yellow_trips', NULL, 109047518, (SELECT count(*) FROM yellow_trips)
  UNION ALL SELECT 'fhv_trips', 'fhv_tripdata_2019-%', 43244696, (SELECT count(*) FROM fhv_trips WHERE filename LIKE 'fhv_tripdata_2019-%')
)
SELECT table_name, pattern, expected_rows, CAST(actual_rows AS BIGINT) AS actual_rows,
  CAST(actual_rows - expected_rows AS BIGINT) AS difference, actual_rows = expected_rows AS matches
FROM e
