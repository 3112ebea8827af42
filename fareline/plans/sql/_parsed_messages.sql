WITH d AS (
  SELECT DISTINCT "partition", "offset", CAST("timestamp" AS TIMESTAMP) AS "timestamp", decode("value") AS raw_value
  FROM trip_messages
),
j AS (
  -- The bare token NaN is not JSON; quote it so that it parses and casts to NaN.
  SELECT *, regexp_replace(raw_value, ':\s*NaN', ': "NaN"', 'g') AS js FROM d
),
v AS (SELECT *, CASE WHEN coalesce(json_valid(js), false) THEN js END AS jv FROM j),
o AS (SELECT *, coalesce(json_type(jv) = 'OBJECT', false) AS is_obj FROM v)
SELECT "partition", "offset", "timestamp", raw_value, is_obj,
  CASE WHEN is_obj THEN try_strptime(json_extract_string(jv, '$.lpep_pickup_datetime'), '%Y-%m-%d %H:%M:%S') END AS lpep_pickup_datetime,
  CASE WHEN is_obj THEN try_strptime(json_extract_string(jv, '$.lpep_dropoff_datetime'), '%Y-%m-%d %H:%M:%S') END AS lpep_dropoff_datetime,
  CASE WHEN is_obj THEN TRY_CAST(json_extract_string(jv, '$.PULocationID') AS INTEGER) END AS PULocationID,
  CASE WHEN is_obj THEN TRY_CAST(json_extract_string(jv, '$.DOLocationID') AS INTEGER) END AS DOLocationID,
  CASE WHEN is_obj THEN TRY_CAST(json_extract_string(jv, '$.passenger_count') AS DOUBLE) END AS pc,
  CASE WHEN is_obj THEN TRY_CAST(json_extract_string(jv, '$.trip_distance') AS DOUBLE) END AS trip_distance,
  CASE WHEN is_obj THEN TRY_CAST(json_extract_string(jv, '$.tip_amount') AS DOUBLE) END AS tip_amount
FROM o
