SELECT 'yellow' AS service, filename, CAST(tpep_pickup_datetime AS TIMESTAMP) AS pickup_datetime, VendorID IS NULL AS missing_owner FROM yellow_trips
UNION ALL
SELECT 'green', filename, try_strptime(lpep_pickup_datetime, '%Y-%m-%d %H:%M:%S'), VendorID IS NULL FROM green_trips
UNION ALL
SELECT 'fhv', filename, CAST(pickup_datetime AS TIMESTAMP), dispatching_base_num IS NULL FROM fhv_trips
