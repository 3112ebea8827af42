WITH f AS (
  SELECT 'yellow' AS service_type, filename, CAST(VendorID AS BIGINT) AS vendorid,
    CAST(tpep_pickup_datetime AS TIMESTAMP) AS pickup_datetime, CAST(tpep_dropoff_datetime AS TIMESTAMP) AS dropoff_datetime,
    CAST(PULocationID AS BIGINT) AS pulocationid, CAST(DOLocationID AS BIGINT) AS dolocationid,
    CAST(fare_amount AS DOUBLE) AS fare_amount
  FROM yellow_trips
  UNION ALL
  SELECT 'green', filename, CAST(VendorID AS BIGINT), lpep_pickup_datetime, lpep_dropoff_datetime,
    CAST(PULocationID AS BIGINT), CAST(DOLocationID AS BIGINT), fare_amount
  FROM {{_green_loaded}}
),
r AS (
  SELECT *, list_filter([
      CASE WHEN fare_amount < 0 THEN 'negative_fare' END,
      CASE WHEN dropoff_datetime < pickup_datetime THEN 'dropoff_before_pickup' END,
      CASE WHEN date_diff('second', pickup_datetime, dropoff_datetime) > 86400 THEN 'over_24_hours' END,
      CASE WHEN strftime(pickup_datetime, '%Y-%m') <> regexp_extract(filename, '(\d{4}-\d{2})', 1) THEN 'pickup_outside_file_month' END,
      CASE WHEN (pulocationid IS NOT NULL AND pulocationid NOT IN (SELECT LocationID FROM taxi_zones))
             OR (dolocationid IS NOT NULL AND dolocationid NOT IN (SELECT LocationID FROM taxi_zones)) THEN 'unknown_zone_id' END,
      CASE WHEN vendorid IS NULL THEN 'missing_vendor' END
    ], lambda x: x IS NOT NULL) AS reasons
  FROM f
)
SELECT * FROM r WHERE len(reasons) > 0
