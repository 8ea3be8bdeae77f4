SELECT year, month, site_id, meter_type,
    sum(d.total_kwh) AS total_kwh,
    avg(d.total_kwh) AS avg_building_kwh,
    count(DISTINCT building_id) AS building_count,
    if(sum(sqft) > 0, sum(d.total_kwh) / sum(sqft), NULL) AS monthly_kwh_per_sqft
FROM {{metric_building_daily}} d
GROUP BY ALL
