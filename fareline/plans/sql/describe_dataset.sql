WITH counts(table_name, rows) AS (
  SELECT 'yellow_trips', count(*) FROM yellow_trips
  UNION ALL SELECT 'green_trips', count(*) FROM green_trips
  UNION ALL SELECT 'fhv_trips', count(*) FROM fhv_trips
  UNION ALL SELECT 'taxi_zones', count(*) FROM taxi_zones
  UNION ALL SELECT 'trip_messages', count(*) FROM trip_messages
  UNION ALL SELECT 'api_pages', count(*) FROM api_pages
  UNION ALL SELECT 'hit_events', count(*) FROM hit_events
)
SELECT c.table_name, c.column_name, CAST(c.ordinal_position AS BIGINT) AS ordinal,
  CASE c.data_type WHEN 'BIGINT' THEN 'bigint' WHEN 'VARCHAR' THEN 'string' WHEN 'TIMESTAMP' THEN 'timestamp_ntz'
    WHEN 'BLOB' THEN 'binary' WHEN 'INTEGER' THEN 'int' WHEN 'DOUBLE' THEN 'double' ELSE lower(c.data_type) END AS data_type,
  CAST(n.rows AS BIGINT) AS rows
FROM information_schema.columns c JOIN counts n ON n.table_name = c.table_name
