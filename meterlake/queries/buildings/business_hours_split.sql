SELECT site_id, primaryspaceusage, is_business_hours,
    sum(kwh) AS total_kwh, avg(kwh) AS avg_kwh, count(*) AS readings_count
FROM {{metric_building_hourly}}
WHERE meter_type = 'electricity'
GROUP BY ALL
