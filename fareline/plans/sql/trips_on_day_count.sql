SELECT DATE '2019-10-15' AS day, count(*) AS trips FROM yellow_trips
WHERE tpep_pickup_datetime >= TIMESTAMP '2019-10-15 00:00:00'
  AND tpep_pickup_datetime < TIMESTAMP '2019-10-16 00:00:00'
