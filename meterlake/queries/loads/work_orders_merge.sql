SELECT work_order_id, building_id, site_id, primaryspaceusage, sqft, created_date, closed_date,
    priority, category, status, description, resolution_notes, days_open,
    update_id AS last_update_id
FROM {{ticket_versions}}
QUALIFY row_number() OVER (
    PARTITION BY work_order_id ORDER BY changed_at DESC NULLS LAST, update_id DESC
) = 1
