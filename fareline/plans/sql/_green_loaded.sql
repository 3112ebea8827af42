-- Raw green text as loaded: times parsed, numeric text as double ('NaN' and
-- other text NULL), flag and file name unchanged.
SELECT
  CASE WHEN regexp_full_match(trim(VendorID), '[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?') THEN TRY_CAST(trim(VendorID) AS DOUBLE) END AS VendorID,
  try_strptime(lpep_pickup_datetime, '%Y-%m-%d %H:%M:%S') AS lpep_pickup_datetime,
  try_strptime(lpep_dropoff_datetime, '%Y-%m-%d %H:%M:%S') AS lpep_dropoff_datetime,
  store_and_fwd_flag,
  CASE WHEN regexp_full_match(trim(RatecodeID), '[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?') THEN TRY_CAST(trim(RatecodeID) AS DOUBLE) END AS RatecodeID,
  CASE WHEN regexp_full_match(trim(PULocationID), '[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?') THEN TRY_CAST(trim(PULocationID) AS DOUBLE) END AS PULocationID,
  CASE WHEN regexp_full_match(trim(DOLocationID), '[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?') THEN TRY_CAST(trim(DOLocationID) AS DOUBLE) END AS DOLocationID,
  CASE WHEN regexp_full_match(trim(passenger_count), '[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?') THEN TRY_CAST(trim(passenger_count) AS DOUBLE) END AS passenger_count,
  CASE WHEN regexp_full_match(trim(trip_distance), '[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?') THEN TRY_CAST(trim(trip_distance) AS DOUBLE) END AS trip_distance,
  CASE WHEN regexp_full_match(trim(fare_amount), '[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?') THEN TRY_CAST(trim(fare_amount) AS DOUBLE) END AS fare_amount,
  CASE WHEN regexp_full_match(trim(extra), '[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?') THEN TRY_CAST(trim(extra) AS DOUBLE) END AS extra,
  CASE WHEN regexp_full_match(trim(mta_tax), '[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?') THEN TRY_CAST(trim(mta_tax) AS DOUBLE) END AS mta_tax,
  CASE WHEN regexp_full_match(trim(tip_amount), '[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?') THEN TRY_CAST(trim(tip_amount) AS DOUBLE) END AS tip_amount,
  CASE WHEN regexp_full_match(trim(tolls_amount), '[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?') THEN TRY_CAST(trim(tolls_amount) AS DOUBLE) END AS tolls_amount,
  CASE WHEN regexp_full_match(trim(ehail_fee), '[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?') THEN TRY_CAST(trim(ehail_fee) AS DOUBLE) END AS ehail_fee,
  CASE WHEN regexp_full_match(trim(improvement_surcharge), '[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?') THEN TRY_CAST(trim(improvement_surcharge) AS DOUBLE) END AS improvement_surcharge,
  CASE WHEN regexp_full_match(trim(total_amount), '[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?') THEN TRY_CAST(trim(total_amount) AS DOUBLE) END AS total_amount,
  CASE WHEN regexp_full_match(trim(payment_type), '[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?') THEN TRY_CAST(trim(payment_type) AS DOUBLE) END AS payment_type,
  CASE WHEN regexp_full_match(trim(trip_type), '[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?') THEN TRY_CAST(trim(trip_type) AS DOUBLE) END AS trip_type,
  CASE WHEN regexp_full_match(trim(congestion_surcharge), '[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?') THEN TRY_CAST(trim(congestion_surcharge) AS DOUBLE) END AS congestion_surcharge,
  filename
FROM green_trips
