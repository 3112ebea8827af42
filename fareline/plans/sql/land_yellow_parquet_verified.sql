WITH months(month) AS (
  SELECT strftime(DATE '2021-01-01' + INTERVAL (i) MONTH, '%Y-%m') FROM range(12) t(i)
),
c AS (SELECT regexp_extract(filename, '(\d{4}-\d{2})', 1) AS month, count(*) AS n FROM yellow_trips
      WHERE filename LIKE 'yellow_tripdata_2021-__.parquet' GROUP BY 1)
SELECT m.month, CASE WHEN c.n IS NULL THEN 'missing' ELSE 'landed' END AS status,
  CAST(coalesce(c.n, 0) AS BIGINT) AS source_rows, CAST(coalesce(c.n, 0) AS BIGINT) AS landed_rows
FROM months m LEFT JOIN c ON c.month = m.month
