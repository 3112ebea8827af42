SELECT CAST(to_json({
    'lpep_pickup_datetime': strftime(lpep_pickup_datetime, '%Y-%m-%d %H:%M:%S'),
    'lpep_dropoff_datetime': strftime(lpep_dropoff_datetime, '%Y-%m-%d %H:%M:%S'),
    'PULocationID': CAST(PULocationID AS BIGINT),
    'DOLocationID': CAST(DOLocationID AS BIGINT),
    'passenger_count': passenger_count,
    'trip_distance': trip_distance,
    'tip_amount': tip_amount}) AS VARCHAR) AS value
FROM {{_green_loaded}}
WHERE filename = 'green_tripdata_2019-10.csv'
