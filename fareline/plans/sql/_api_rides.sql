WITH r AS (
  SELECT page_number, unnest(from_json(body, '[{"End_Lat":"DOUBLE","End_Lon":"DOUBLE","Fare_Amt":"DOUBLE","Passenger_Count":"BIGINT","Payment_Type":"VARCHAR","Rate_Code":"VARCHAR","Start_Lat":"DOUBLE","Start_Lon":"DOUBLE","Tip_Amt":"DOUBLE","Tolls_Amt":"DOUBLE","Total_Amt":"DOUBLE","Trip_Distance":"DOUBLE","Trip_Dropoff_DateTime":"VARCHAR","Trip_Pickup_DateTime":"VARCHAR","mta_tax":"DOUBLE","store_and_forward":"VARCHAR","surcharge":"DOUBLE","vendor_name":"VARCHAR"}]')) AS x
  FROM api_pages
)
SELECT page_number, x.End_Lat AS end_lat, x.End_Lon AS end_lon, x.Fare_Amt AS fare_amt,
  x.Passenger_Count AS passenger_count, x.Payment_Type AS payment_type, x.Rate_Code AS rate_code,
  x.Start_Lat AS start_lat, x.Start_Lon AS start_lon, x.Tip_Amt AS tip_amt, x.Tolls_Amt AS tolls_amt,
  x.Total_Amt AS total_amt, x.Trip_Distance AS trip_distance,
  try_strptime(x.Trip_Dropoff_DateTime, '%Y-%m-%d %H:%M:%S') AS trip_dropoff_date_time,
  try_strptime(x.Trip_Pickup_DateTime, '%Y-%m-%d %H:%M:%S') AS trip_pickup_date_time,
  x.mta_tax AS mta_tax, x.store_and_forward AS store_and_forward, x.surcharge AS surcharge,
  x.vendor_name AS vendor_name
FROM r
