SELECT weekday_type, avg(avg_hourly_kwh) AS avg_hourly_kwh
FROM {{metric_building_daily}}
WHERE meter_type = 'electricity'
GROUP BY ALL
