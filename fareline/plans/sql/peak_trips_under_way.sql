WITH trips AS (
  SELECT service_type, pickup_datetime AS begun, dropoff_datetime AS ended FROM {{fact_trips}}
  UNION ALL
  SELECT 'App', pickup_datetime, dropoff_datetime FROM app_trips
),
-- The number only rises at a pickup, so a day's peak is at one or at midnight.
instants AS (
  SELECT service_type, begun AS instant FROM trips WHERE ended > begun
  UNION
  SELECT service_type, unnest(generate_series(date_trunc('day', begun) + INTERVAL 1 DAY,
    ended - INTERVAL 1 MICROSECOND, INTERVAL 1 DAY)) FROM trips WHERE ended > begun
),
counted AS (
  SELECT i.service_type, i.instant, count(*) AS n FROM instants i
  JOIN trips t ON t.service_type = i.service_type AND t.begun <= i.instant AND t.ended > i.instant GROUP BY ALL
)
SELECT service_type, CAST(instant AS DATE) AS day, n AS peak_trips, instant AS peak_at FROM counted
QUALIFY row_number() OVER (PARTITION BY service_type, CAST(instant AS DATE) ORDER BY n DESC, instant) = 1
