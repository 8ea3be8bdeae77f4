SELECT work_order_id, t.building_id, priority, created_date,
    coalesce(closed_date, DATE '2018-03-01') AS period_end,
    sum(total_kwh) AS total_kwh, count(date) AS days_with_data
FROM {{work_order_table}} t
LEFT JOIN {{metric_building_daily}} d
    ON d.building_id = t.building_id AND meter_type = 'electricity'
    AND date BETWEEN created_date AND coalesce(closed_date, DATE '2018-03-01')
GROUP BY ALL
