WITH tickets AS (
    SELECT t.*, b.building_id IS NOT NULL AS is_listed, b.site_id AS listed_site
    FROM {{work_order_table}} t
    LEFT JOIN building_metadata b USING (building_id)
), examined AS (
    SELECT 'unique_ticket' AS check_name, work_order_id IS NULL OR count(*) > 1 AS failed
    FROM tickets GROUP BY work_order_id
    UNION ALL SELECT 'created_date_present', created_date IS NULL FROM tickets
    UNION ALL SELECT 'dates_in_order', closed_date < created_date FROM tickets
    UNION ALL SELECT 'status_fits_dates', (status = 'Closed') = (closed_date IS NULL) FROM tickets
    UNION ALL
    SELECT 'known_priority', (priority IN ('Low', 'Medium', 'High', 'Critical')) IS NOT TRUE
    FROM tickets
    UNION ALL
    SELECT 'known_category',
        (category IN ('HVAC', 'Electrical', 'Envelope', 'Lighting', 'Plumbing')) IS NOT TRUE
    FROM tickets
    UNION ALL
    SELECT 'known_status', (status IN ('Open', 'In Progress', 'Closed')) IS NOT TRUE FROM tickets
    UNION ALL SELECT 'building_listed', NOT is_listed FROM tickets
    UNION ALL SELECT 'site_agrees', site_id <> listed_site FROM tickets
    UNION ALL
    SELECT unnest(['unique_ticket', 'created_date_present', 'dates_in_order', 'status_fits_dates',
                   'known_priority', 'known_category', 'known_status', 'building_listed',
                   'site_agrees']), NULL
)
SELECT check_name, count(failed) AS checked, count(*) FILTER (failed) AS violations
FROM examined
GROUP BY ALL
