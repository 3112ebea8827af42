SELECT revenue_zone, revenue_month, service_type FROM {{monthly_zone_revenue}}
WHERE revenue_monthly_total_amount IS NULL
