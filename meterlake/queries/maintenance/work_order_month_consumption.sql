SELECT work_order_id, t.building_id, created_date,
    sum(total_kwh) AS month_kwh, count(date) AS days_with_data
FROM {{lowercase_tickets}} t
LEFT JOIN {{metric_building_daily}} d
    ON d.building_id = t.building_id AND meter_type = 'electricity'
    AND last_day(date) = last_day(created_date)
WHERE contains(lower_description, 'chiller')
GROUP BY ALL
