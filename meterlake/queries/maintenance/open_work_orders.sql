SELECT building_id, count(*) AS open_tickets, min(created_date) AS oldest_created_date
FROM {{work_order_table}}
WHERE status <> 'Closed' AND priority IN ('High', 'Critical')
GROUP BY ALL
