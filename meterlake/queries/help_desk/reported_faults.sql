SELECT min(request_id) AS fault_id, building_id,
    min(created_at)::DATE AS first_reported, max(created_at)::DATE AS last_reported,
    count(request_id) AS requests, count(reports.work_order_id) AS work_orders,
    any_value(reports.work_order_id ORDER BY created_date, reports.work_order_id) AS work_order_id,
    (min(created_date) FILTER (request_id IS NULL) - first_reported)::INTEGER AS days_to_work_order,
    CASE WHEN work_orders = 0 THEN 'No work order'
        WHEN bool_or(status <> 'Closed') THEN 'Unresolved'
        WHEN last_reported > max(closed_date) THEN 'Reported after closing'
        ELSE 'Closed' END AS outcome
FROM {{matched_reports}} reports
GROUP BY fault, building_id HAVING requests > 0
