SELECT 'household' AS source, household_id::VARCHAR AS entity_id, 'electricity' AS meter_type,
    date_day AS date, readings_count, readings_count / 1440 AS coverage,
    readings_count >= 1296 AS is_complete
FROM {{household_metric_daily}}
UNION ALL
SELECT 'building', building_id, meter_type, date, hours_with_data, hours_with_data / 24,
    hours_with_data >= 22
FROM {{metric_building_daily}}
