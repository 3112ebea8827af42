SELECT date_trunc('hour', CAST(event_timestamp AS TIMESTAMP)) AS event_hour, test_data, CAST(count(*) AS INTEGER) AS num_hits
FROM hit_events GROUP BY 1, 2
