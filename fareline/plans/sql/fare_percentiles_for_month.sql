SELECT service_type, p97, p95, p90 FROM {{_fare_percentile_groups}} WHERE year = 2020 AND month = 4
