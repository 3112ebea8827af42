SELECT regexp_extract(filename, '(\d{4}-\d{2})', 1) AS month, filename, count(*) AS rows
FROM fhv_trips
WHERE filename IN ('fhv_tripdata_2019-01.csv', 'fhv_tripdata_2019-02.csv', 'fhv_tripdata_2019-03.csv',
                   'fhv_tripdata_2019-04.csv', 'fhv_tripdata_2019-05.csv', 'fhv_tripdata_2019-06.csv',
                   'fhv_tripdata_2019-07.csv', 'fhv_tripdata_2019-08.csv', 'fhv_tripdata_2019-09.csv',
                   'fhv_tripdata_2019-10.csv', 'fhv_tripdata_2019-11.csv', 'fhv_tripdata_2019-12.csv')
GROUP BY 1, 2
