WITH typed AS (
  SELECT
    CAST(VendorID AS BIGINT) AS vendorid,
    CASE WHEN NOT isnan(RatecodeID) THEN CAST(round(RatecodeID) AS BIGINT) END AS ratecodeid,
    CAST(PULocationID AS BIGINT) AS pickup_locationid,
    CAST(DOLocationID AS BIGINT) AS dropoff_locationid,
    CAST(tpep_pickup_datetime AS TIMESTAMP) AS pickup_datetime,
    CAST(tpep_dropoff_datetime AS TIMESTAMP) AS dropoff_datetime,
    store_and_fwd_flag,
    CASE WHEN NOT isnan(passenger_count) THEN CAST(round(passenger_count) AS BIGINT) END AS passenger_count,
    CASE WHEN NOT isnan(trip_distance) THEN TRY_CAST(trip_distance AS DECIMAL(38,9)) END AS trip_distance,
    CAST(1 AS BIGINT) AS trip_type,
    CASE WHEN NOT isnan(fare_amount) THEN TRY_CAST(fare_amount AS DECIMAL(38,9)) END AS fare_amount,
    CASE WHEN NOT isnan(extra) THEN TRY_CAST(extra AS DECIMAL(38,9)) END AS extra,
    CASE WHEN NOT isnan(mta_tax) THEN TRY_CAST(mta_tax AS DECIMAL(38,9)) END AS mta_tax,
    CASE WHEN NOT isnan(tip_amount) THEN TRY_CAST(tip_amount AS DECIMAL(38,9)) END AS tip_amount,
    CASE WHEN NOT isnan(tolls_amount) THEN TRY_CAST(tolls_amount AS DECIMAL(38,9)) END AS tolls_amount,
    CAST(0 AS DECIMAL(38,9)) AS ehail_fee,
    CASE WHEN NOT isnan(improvement_surcharge) THEN TRY_CAST(improvement_surcharge AS DECIMAL(38,9)) END AS improvement_surcharge,
    CASE WHEN NOT isnan(total_amount) THEN TRY_CAST(total_amount AS DECIMAL(38,9)) END AS total_amount,
    coalesce(CAST(payment_type AS BIGINT), 0) AS payment_type
  FROM yellow_trips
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
