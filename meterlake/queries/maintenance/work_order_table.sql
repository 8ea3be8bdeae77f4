SELECT work_order_id, building_id, site_id, primaryspaceusage, sqft, created_date, closed_date,
    priority, category, status, description, resolution_notes, days_open
FROM {{ticket_versions}}
WHERE update_id IS NULL
