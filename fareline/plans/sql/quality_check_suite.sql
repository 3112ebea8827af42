WITH c AS (SELECT * FROM {{_staging_check_counts}}),
checks AS (
  SELECT 'unique' AS test, table_name, 'tripid' AS column_name, 'warn' AS severity, uniq AS failures FROM c
  UNION ALL SELECT 'not_null', table_name, 'tripid', 'warn', not_null FROM c
  UNION ALL SELECT 'relationships', table_name, 'pickup_locationid', 'warn', pu FROM c
  UNION ALL SELECT 'relationships', table_name, 'dropoff_locationid', dropoff_severity, do_ FROM c
  UNION ALL SELECT 'accepted_values', table_name, 'payment_type', 'warn', pay FROM c
  UNION ALL SELECT 'not_null', 'dm_monthly_zone_revenue', 'revenue_monthly_total_amount', 'error',
    (SELECT count(*) FROM {{monthly_zone_revenue}} WHERE revenue_monthly_total_amount IS NULL)
)
SELECT test || '_' || table_name || '_' || column_name AS check_name, table_name, column_name, severity,
  CAST(failures AS BIGINT) AS failures, CASE WHEN failures = 0 THEN 'pass' ELSE severity END AS status
FROM checks
