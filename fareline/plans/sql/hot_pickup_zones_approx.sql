WITH c AS (SELECT PULocationID AS pulocationid, count(*) AS approx_count FROM yellow_trips GROUP BY 1)
SELECT * FROM c WHERE approx_count >= 0.05 * (SELECT count(*) FROM yellow_trips)
