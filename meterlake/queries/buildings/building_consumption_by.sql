SELECT dimension, member, sum(kwh) AS total_kwh, count(*) AS building_days,
    avg(kwh) AS avg_daily_kwh
FROM (
    SELECT total_kwh AS kwh,
        unnest(['site_id', 'primaryspaceusage', 'season']) AS dimension,
        unnest([site_id, primaryspaceusage, season]) AS member
    FROM {{metric_building_daily}}
    WHERE meter_type = 'electricity'
)
GROUP BY ALL
