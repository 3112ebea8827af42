SELECT tripid, vendorid, pickup_datetime, total_amount FROM {{stage_green}} ORDER BY tripid LIMIT 100
