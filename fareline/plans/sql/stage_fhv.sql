SELECT dispatching_base_num, CAST(pickup_datetime AS TIMESTAMP) AS pickup_datetime,
  CAST(dropOff_datetime AS TIMESTAMP) AS dropoff_datetime, PUlocationID AS pulocationid,
  DOlocationID AS dolocationid, SR_Flag AS sr_flag, Affiliated_base_number AS affiliated_base_number,
  filename
FROM fhv_trips
WHERE dispatching_base_num IS NOT NULL
