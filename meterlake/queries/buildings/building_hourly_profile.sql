SELECT hour, primaryspaceusage, avg(kwh) AS avg_kwh, count(*) AS sample_count
FROM {{metric_building_hourly}}
WHERE meter_type = 'electricity' AND building_id IN (SELECT building_id FROM building_metadata)
GROUP BY ALL
