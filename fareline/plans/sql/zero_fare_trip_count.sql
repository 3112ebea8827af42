SELECT count(*) AS trips FROM yellow_trips
WHERE fare_amount = 0
  AND filename IN ('yellow_tripdata_2019-01.parquet', 'yellow_tripdata_2019-02.parquet',
                   'yellow_tripdata_2019-03.parquet', 'yellow_tripdata_2019-04.parquet',
                   'yellow_tripdata_2019-05.parquet', 'yellow_tripdata_2019-06.parquet')
