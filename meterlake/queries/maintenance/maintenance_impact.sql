SELECT work_order_id, t.building_id, category,
    count(*) FILTER (created_date - date BETWEEN 1 AND 30) AS days_before,
    count(*) FILTER (date - closed_date BETWEEN 1 AND 30) AS days_after,
    avg(total_kwh) FILTER (created_date - date BETWEEN 1 AND 30) AS avg_kwh_before,
    avg(total_kwh) FILTER (date - closed_date BETWEEN 1 AND 30) AS avg_kwh_after,
    avg_kwh_after - avg_kwh_before AS change_kwh,
    100 * change_kwh / nullif(avg_kwh_before, 0) AS change_pct
FROM {{work_order_table}} t
LEFT JOIN {{metric_building_daily}} d
    ON d.building_id = t.building_id AND meter_type = 'electricity'
WHERE status = 'Closed' AND created_date IS NOT NULL AND closed_date IS NOT NULL
GROUP BY work_order_id, t.building_id, category
