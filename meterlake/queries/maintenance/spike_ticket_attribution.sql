SELECT s.building_id, meter_type, date, z_score,
    count(created_date) AS related_tickets,
    first(work_order_id ORDER BY abs(created_date - date), work_order_id NULLS FIRST)
        AS nearest_work_order_id,
    first(category ORDER BY abs(created_date - date), work_order_id NULLS FIRST)
        AS nearest_category
FROM {{consumption_spikes}} s
LEFT JOIN {{work_order_table}} t
    ON t.building_id = s.building_id AND created_date <= date + 7
    AND coalesce(closed_date, DATE 'infinity') >= date
GROUP BY ALL
