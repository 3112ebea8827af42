WITH g AS (
  SELECT * FROM green_trips
  WHERE regexp_full_match(trim(VendorID), '[+-]?[0-9]+') AND TRY_CAST(trim(VendorID) AS BIGINT) IS NOT NULL
),
y AS (SELECT * FROM yellow_trips WHERE VendorID IS NOT NULL)
SELECT 'Green' AS service_type, (SELECT count(*) FROM g) AS raw_rows,
  (SELECT count(*) FROM (SELECT DISTINCT TRY_CAST(trim(VendorID) AS BIGINT), try_strptime(lpep_pickup_datetime, '%Y-%m-%d %H:%M:%S') FROM g)) AS staged_rows,
  (SELECT count(*) FROM g) - (SELECT count(*) FROM (SELECT DISTINCT TRY_CAST(trim(VendorID) AS BIGINT), try_strptime(lpep_pickup_datetime, '%Y-%m-%d %H:%M:%S') FROM g)) AS removed_rows,
  (SELECT count(*) FROM g) - (SELECT count(*) FROM (SELECT DISTINCT * FROM g)) AS exact_repeat_rows
UNION ALL
SELECT 'Yellow', (SELECT count(*) FROM y),
  (SELECT count(*) FROM (SELECT DISTINCT VendorID, tpep_pickup_datetime FROM y)),
  (SELECT count(*) FROM y) - (SELECT count(*) FROM (SELECT DISTINCT VendorID, tpep_pickup_datetime FROM y)),
  (SELECT count(*) FROM y) - (SELECT count(*) FROM (SELECT DISTINCT * FROM y))
