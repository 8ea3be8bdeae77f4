SELECT building_id, year, site_id, primaryspaceusage, sqft,
    sum(kwh) AS total_kwh, count(*) AS days_with_data, 365 * sum(kwh) / sum(sqft) AS eui
FROM {{sized_building_days}}
GROUP BY ALL
