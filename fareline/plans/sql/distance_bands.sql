WITH q AS (
  SELECT trip_distance AS d FROM {{_green_loaded}}
  WHERE lpep_dropoff_datetime >= TIMESTAMP '2019-10-01 00:00:00'
    AND lpep_dropoff_datetime < TIMESTAMP '2019-11-01 00:00:00'
),
bands(band, lo, hi) AS (VALUES ('up to 1', NULL, 1.0), ('1 to 3', 1.0, 3.0), ('3 to 7', 3.0, 7.0),
                              ('7 to 10', 7.0, 10.0), ('over 10', 10.0, NULL))
SELECT band, CAST(count(q.d) AS BIGINT) AS trips
FROM bands LEFT JOIN q ON q.d IS NOT NULL AND (lo IS NULL OR q.d > lo) AND (hi IS NULL OR q.d <= hi)
GROUP BY band
