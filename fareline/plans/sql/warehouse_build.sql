SELECT 'table' AS step, 'dim_zones' AS name, count(*) AS rows, 'built' AS status FROM {{dim_zones}}
UNION ALL SELECT 'table', 'stg_green_tripdata', count(*), 'built' FROM {{stage_green}}
UNION ALL SELECT 'table', 'stg_yellow_tripdata', count(*), 'built' FROM {{stage_yellow}}
UNION ALL SELECT 'table', 'stg_fhv_tripdata', count(*), 'built' FROM {{stage_fhv}}
UNION ALL SELECT 'table', 'fact_trips', count(*), 'built' FROM {{fact_trips}}
UNION ALL SELECT 'table', 'dim_fhv_trips', count(*), 'built' FROM {{fhv_trips_core}}
UNION ALL SELECT 'table', 'dm_monthly_zone_revenue', count(*), 'built' FROM {{monthly_zone_revenue}}
UNION ALL SELECT 'table', 'fct_quarterly_revenue', count(*), 'built' FROM {{quarterly_revenue_yoy}}
UNION ALL SELECT 'table', 'fct_monthly_fare_percentiles', count(*), 'built' FROM {{_fare_percentile_groups}}
UNION ALL SELECT 'table', 'fct_route_travel_time_p90', count(*), 'built' FROM {{_route_p90_groups}}
UNION ALL SELECT 'check', check_name, failures, status FROM {{quality_check_suite}}
