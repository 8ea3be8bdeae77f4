SELECT building_id, count(*) AS open_tickets, min(created_date) AS oldest_created_date,
    count(*) FILTER (priority = 'Critical' AND category = 'HVAC' AND days_open > 30)
        AS overdue_critical_hvac
FROM {{work_orders_merge}}
WHERE status <> 'Closed' AND priority IN ('High', 'Critical')
GROUP BY ALL
