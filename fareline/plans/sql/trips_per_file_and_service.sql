SELECT filename, service, count(*) AS rows, count(*) FILTER (WHERE missing_owner) AS null_vendor_or_base,
  min(pickup_datetime) AS first_pickup, max(pickup_datetime) AS last_pickup
FROM {{_file_pickups}} GROUP BY 1, 2
