WITH t AS (
  SELECT PULocationID, DOLocationID, lpep_dropoff_datetime AS ts,
    CASE WHEN lag(lpep_dropoff_datetime) OVER w IS NULL
           OR lpep_dropoff_datetime - lag(lpep_dropoff_datetime) OVER w > INTERVAL 5 MINUTE THEN 1 ELSE 0 END AS new_session
  FROM {{stream_parse_messages}}
  WINDOW w AS (PARTITION BY PULocationID, DOLocationID ORDER BY lpep_dropoff_datetime)
),
s AS (
  SELECT *, sum(new_session) OVER (PARTITION BY PULocationID, DOLocationID ORDER BY ts ROWS UNBOUNDED PRECEDING) AS sid FROM t
),
g AS (
  SELECT PULocationID, DOLocationID, min(ts) AS window_start, max(ts) + INTERVAL 5 MINUTE AS window_end,
    count(*) AS trip_count, max(ts) - min(ts) AS span
  FROM s GROUP BY PULocationID, DOLocationID, sid
)
SELECT CAST(row_number() OVER (ORDER BY trip_count DESC, span DESC, PULocationID, DOLocationID, window_start) AS BIGINT) AS position,
  PULocationID, DOLocationID, window_start, window_end, trip_count
FROM g ORDER BY position LIMIT 1
