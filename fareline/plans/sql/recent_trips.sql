SELECT service_type, tripid, pickup_datetime, total_amount FROM {{fact_trips}}
WHERE pickup_datetime >= CAST(current_date - INTERVAL 30 DAY AS TIMESTAMP)
