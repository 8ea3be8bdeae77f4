SELECT building_id, site_id, primaryspaceusage, sqft,
    sum(kwh) AS total_kwh_2016_2017,
    sum(kwh_per_sqft) AS total_kwh_per_sqft,
    sum(kwh_per_sqft) / 2 AS annual_kwh_per_sqft
FROM {{metric_building_hourly}}
WHERE meter_type = 'electricity' AND sqft > 0
GROUP BY ALL
ORDER BY round(sum(kwh_per_sqft), 10) DESC, building_id
LIMIT 20
