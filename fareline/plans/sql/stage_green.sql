WITH typed AS (
  SELECT
    CASE WHEN regexp_full_match(trim(VendorID), '[+-]?[0-9]+') THEN TRY_CAST(trim(VendorID) AS BIGINT) END AS vendorid,
    CASE WHEN regexp_full_match(trim(RatecodeID), '[+-]?[0-9]+') THEN TRY_CAST(trim(RatecodeID) AS BIGINT) END AS ratecodeid,
    CASE WHEN regexp_full_match(trim(PULocationID), '[+-]?[0-9]+') THEN TRY_CAST(trim(PULocationID) AS BIGINT) END AS pickup_locationid,
    CASE WHEN regexp_full_match(trim(DOLocationID), '[+-]?[0-9]+') THEN TRY_CAST(trim(DOLocationID) AS BIGINT) END AS dropoff_locationid,
    try_strptime(lpep_pickup_datetime, '%Y-%m-%d %H:%M:%S') AS pickup_datetime,
    try_strptime(lpep_dropoff_datetime, '%Y-%m-%d %H:%M:%S') AS dropoff_datetime,
    store_and_fwd_flag,
    CASE WHEN regexp_full_match(trim(passenger_count), '[+-]?[0-9]+') THEN TRY_CAST(trim(passenger_count) AS BIGINT) END AS passenger_count,
    CASE WHEN regexp_full_match(trim(trip_distance), '[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?') THEN TRY_CAST(trim(trip_distance) AS DECIMAL(38,9)) END AS trip_distance,
    CASE WHEN regexp_full_match(trim(trip_type), '[+-]?[0-9]+') THEN TRY_CAST(trim(trip_type) AS BIGINT) END AS trip_type,
    CASE WHEN regexp_full_match(trim(fare_amount), '[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?') THEN TRY_CAST(trim(fare_amount) AS DECIMAL(38,9)) END AS fare_amount,
    CASE WHEN regexp_full_match(trim(extra), '[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?') THEN TRY_CAST(trim(extra) AS DECIMAL(38,9)) END AS extra,
    CASE WHEN regexp_full_match(trim(mta_tax), '[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?') THEN TRY_CAST(trim(mta_tax) AS DECIMAL(38,9)) END AS mta_tax,
    CASE WHEN regexp_full_match(trim(tip_amount), '[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?') THEN TRY_CAST(trim(tip_amount) AS DECIMAL(38,9)) END AS tip_amount,
    CASE WHEN regexp_full_match(trim(tolls_amount), '[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?') THEN TRY_CAST(trim(tolls_amount) AS DECIMAL(38,9)) END AS tolls_amount,
    CASE WHEN regexp_full_match(trim(ehail_fee), '[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?') THEN TRY_CAST(trim(ehail_fee) AS DECIMAL(38,9)) END AS ehail_fee,
    CASE WHEN regexp_full_match(trim(improvement_surcharge), '[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?') THEN TRY_CAST(trim(improvement_surcharge) AS DECIMAL(38,9)) END AS improvement_surcharge,
    CASE WHEN regexp_full_match(trim(total_amount), '[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?') THEN TRY_CAST(trim(total_amount) AS DECIMAL(38,9)) END AS total_amount,
    coalesce(CASE WHEN regexp_full_match(trim(payment_type), '[+-]?[0-9]+') THEN TRY_CAST(trim(payment_type) AS BIGINT) END, 0) AS payment_type
  FROM green_trips
),
ranked AS (
  SELECT *, row_number() OVER (
    PARTITION BY vendorid, pickup_datetime
    ORDER BY dropoff_datetime ASC NULLS LAST, pickup_locationid ASC NULLS LAST,
             dropoff_locationid ASC NULLS LAST, trip_distance ASC NULLS LAST,
             fare_amount ASC NULLS LAST, tip_amount ASC NULLS LAST, payment_type ASC NULLS LAST,
             ratecodeid ASC NULLS LAST, store_and_fwd_flag ASC NULLS LAST,
             passenger_count ASC NULLS LAST, trip_type ASC NULLS LAST, extra ASC NULLS LAST,
             mta_tax ASC NULLS LAST, tolls_amount ASC NULLS LAST, ehail_fee ASC NULLS LAST,
             improvement_surcharge ASC NULLS LAST, total_amount ASC NULLS LAST) AS rn
  FROM typed WHERE vendorid IS NOT NULL
)
SELECT md5(CAST(vendorid AS VARCHAR) || '-' || strftime(pickup_datetime, '%Y-%m-%d %H:%M:%S')) AS tripid,
  vendorid, ratecodeid, pickup_locationid, dropoff_locationid, pickup_datetime, dropoff_datetime,
  store_and_fwd_flag, passenger_count, trip_distance, trip_type, fare_amount, extra, mta_tax,
  tip_amount, tolls_amount, ehail_fee, improvement_surcharge, total_amount, payment_type,
  CASE payment_type WHEN 1 THEN 'Credit card' WHEN 2 THEN 'Cash' WHEN 3 THEN 'No charge'
    WHEN 4 THEN 'Dispute' WHEN 5 THEN 'Unknown' WHEN 6 THEN 'Voided trip' ELSE 'EMPTY' END AS payment_type_description
FROM ranked WHERE rn = 1
