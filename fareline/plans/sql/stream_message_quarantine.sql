SELECT "partition", "offset", "timestamp", raw_value FROM {{_parsed_messages}}
WHERE NOT (is_obj AND lpep_pickup_datetime IS NOT NULL AND lpep_dropoff_datetime IS NOT NULL)
