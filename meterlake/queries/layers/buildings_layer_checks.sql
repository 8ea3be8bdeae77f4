WITH readings AS (
    SELECT 'files' AS source, * FROM {{meter_file_staging}}
    UNION ALL SELECT 'feed', ts, building_id, meter_type, kwh FROM meter_readings WHERE kwh >= 0
), listed AS (
    SELECT DISTINCT source, meter_type, b.*
    FROM readings
    JOIN {{dim_building}} b USING (building_id)
), examined AS (
    SELECT source, 'ts_present' AS check_name, ts IS NULL AS failed FROM readings
    UNION ALL SELECT source, 'finite_kwh', NOT isfinite(kwh) FROM readings
    UNION ALL
    SELECT source, 'unique_reading', count(*) > 1 FROM readings
    WHERE ts IS NOT NULL GROUP BY source, building_id, meter_type, ts
    UNION ALL
    SELECT source, 'day_length', count(*) > 24 FROM readings
    WHERE ts IS NOT NULL GROUP BY source, building_id, meter_type, ts::DATE
    UNION ALL
    SELECT source, 'building_listed', building_id NOT IN (SELECT building_id FROM building_metadata)
    FROM (SELECT DISTINCT source, building_id FROM readings)
    UNION ALL
    SELECT source, 'area_positive', sqft IS NULL OR sqft <= 0
    FROM (SELECT DISTINCT source, building_id, sqft FROM listed)
    UNION ALL
    SELECT source, 'meter_flagged', flag IS NOT TRUE
    FROM listed UNPIVOT INCLUDE NULLS (flag FOR name IN (COLUMNS('^has_')))
    WHERE name = 'has_' || meter_type
    UNION ALL
    SELECT source, unnest(['ts_present', 'finite_kwh', 'unique_reading', 'day_length',
                           'building_listed', 'area_positive', 'meter_flagged']), NULL
    FROM (VALUES ('files'), ('feed')) sources(source)
)
SELECT source, check_name, count(failed) AS checked, count(*) FILTER (failed) AS violations
FROM examined
GROUP BY ALL
