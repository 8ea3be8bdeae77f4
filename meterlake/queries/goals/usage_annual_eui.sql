SELECT primaryspaceusage, year, 365 * sum(kwh) / sum(sqft) AS eui
FROM {{sized_building_days}}
GROUP BY ALL
