SELECT DISTINCT VendorID FROM yellow_trips
WHERE filename IN ('yellow_tripdata_2019-01.parquet', 'yellow_tripdata_2019-02.parquet',
                   'yellow_tripdata_2019-03.parquet', 'yellow_tripdata_2019-04.parquet',
                   'yellow_tripdata_2019-05.parquet', 'yellow_tripdata_2019-06.parquet')
  AND tpep_dropoff_datetime BETWEEN TIMESTAMP '2019-03-01 00:00:00' AND TIMESTAMP '2019-03-15 00:00:00'
