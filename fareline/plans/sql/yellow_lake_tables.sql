WITH s AS (
  SELECT count(*) AS rows, count(DISTINCT PULocationID) AS d FROM yellow_trips
  WHERE filename IN ('yellow_tripdata_2019-01.parquet', 'yellow_tripdata_2019-02.parquet',
                     'yellow_tripdata_2019-03.parquet', 'yellow_tripdata_2019-04.parquet',
                     'yellow_tripdata_2019-05.parquet', 'yellow_tripdata_2019-06.parquet')
)
SELECT t.table_name, s.rows, s.d AS distinct_pickup_locations
FROM (VALUES ('external'), ('stored'), ('partitioned')) t(table_name), s
