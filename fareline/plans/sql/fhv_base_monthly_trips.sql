SELECT dispatching_base_num, CAST(year(pickup_datetime) AS BIGINT) AS year, CAST(month(pickup_datetime) AS BIGINT) AS month,
  count(*) AS trips, count(*) FILTER (WHERE sr_flag = 1) AS shared_trips, count(pulocationid) AS with_pickup_zone
FROM {{stage_fhv}} GROUP BY 1, 2, 3
