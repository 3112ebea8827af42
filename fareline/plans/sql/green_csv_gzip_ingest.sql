SELECT filename, count(*) AS rows FROM green_trips GROUP BY 1
