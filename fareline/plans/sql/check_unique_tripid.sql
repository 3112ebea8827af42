SELECT tripid, count(*) AS occurrences FROM {{fact_trips}}
WHERE tripid IS NOT NULL GROUP BY 1 HAVING count(*) > 1
