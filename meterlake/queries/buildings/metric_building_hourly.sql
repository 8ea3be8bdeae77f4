SELECT ts, building_id, meter_type, kwh, site_id, primaryspaceusage, sqm, sqft,
    if(sqft > 0, kwh / sqft, NULL) AS kwh_per_sqft,
    date, year, month, hour, weekday_type, season, is_business_hours
FROM meter_readings
JOIN {{buildings_dim_time}} USING (ts)
LEFT JOIN building_metadata USING (building_id)
WHERE kwh >= 0
