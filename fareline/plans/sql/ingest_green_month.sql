SELECT * FROM {{_green_loaded}} WHERE filename = 'green_tripdata_2019-10.csv'
