SELECT work_order_id, building_id, site_id, created_date, status, days_open
FROM {{work_order_table}}
WHERE status <> 'Closed' AND priority = 'Critical' AND category = 'HVAC' AND days_open > 30
