SELECT test_data, CAST(event_timestamp AS TIMESTAMP) AS event_timestamp FROM hit_events
