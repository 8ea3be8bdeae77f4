SELECT site_id, sum(total_kwh) / nullif(sum(sqft), 0) AS eui
FROM {{metric_building_daily}}
WHERE meter_type = 'electricity'
GROUP BY ALL
