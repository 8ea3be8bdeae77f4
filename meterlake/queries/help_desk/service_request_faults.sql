SELECT request_id, building_id, created_at, min(request_id) OVER same_fault AS fault_id,
    first_value(work_order_id IGNORE NULLS) OVER same_fault AS work_order_id
FROM {{matched_reports}} reports
WINDOW same_fault AS (
    PARTITION BY fault ORDER BY created_date, reports.work_order_id
    ROWS BETWEEN UNBOUNDED PRECEDING AND UNBOUNDED FOLLOWING)
QUALIFY request_id IS NOT NULL
