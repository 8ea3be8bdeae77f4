SELECT date, building_id, site_id, primaryspaceusage, meter_type,
    sum(kwh) AS total_kwh,
    count(*) AS hours_with_data,
    avg(kwh) AS avg_hourly_kwh,
    max(kwh) AS peak_hourly_kwh,
    sqft, sqm,
    sum(kwh_per_sqft) AS daily_kwh_per_sqft,
    year, month, season, weekday_type
FROM {{metric_building_hourly}}
GROUP BY ALL
