-- Each relation gets one extra row of nulls, so that an empty one still shows its columns.
WITH hourly AS ({{household_metric_hourly}} UNION ALL BY NAME SELECT NULL AS household_id),
daily AS ({{household_metric_daily}} UNION ALL BY NAME SELECT NULL AS household_id),
buildings AS ({{dim_building}} UNION ALL BY NAME SELECT NULL AS site_id),
building_hours AS ({{metric_building_hourly}} UNION ALL BY NAME SELECT NULL AS site_id),
building_days AS ({{metric_building_daily}} UNION ALL BY NAME SELECT NULL AS site_id),
site_months AS ({{metric_site_monthly}} UNION ALL BY NAME SELECT NULL AS site_id),
cells AS (
    SELECT 'household_metric_hourly' AS table_name, *
    FROM (UNPIVOT (SELECT [typeof(COLUMNS(*)), COLUMNS(*)::VARCHAR] FROM hourly) ON *)
    UNION ALL SELECT 'household_metric_daily', *
    FROM (UNPIVOT (SELECT [typeof(COLUMNS(*)), COLUMNS(*)::VARCHAR] FROM daily) ON *)
    UNION ALL SELECT 'dim_building', *
    FROM (UNPIVOT (SELECT [typeof(COLUMNS(*)), COLUMNS(*)::VARCHAR] FROM buildings) ON *)
    UNION ALL SELECT 'metric_building_hourly', *
    FROM (UNPIVOT (SELECT [typeof(COLUMNS(*)), COLUMNS(*)::VARCHAR] FROM building_hours) ON *)
    UNION ALL SELECT 'metric_building_daily', *
    FROM (UNPIVOT (SELECT [typeof(COLUMNS(*)), COLUMNS(*)::VARCHAR] FROM building_days) ON *)
    UNION ALL SELECT 'metric_site_monthly', *
    FROM (UNPIVOT (SELECT [typeof(COLUMNS(*)), COLUMNS(*)::VARCHAR] FROM site_months) ON *)
), typed AS (
    SELECT table_name, name AS column_name, value[2] AS text,
        CASE value[1]
            WHEN 'VARCHAR' THEN 'string'
            WHEN 'INTEGER' THEN 'int'
            WHEN 'TIMESTAMP' THEN 'timestamp_ntz'
            ELSE lower(value[1])
        END AS data_type,
        data_type IN ('int', 'bigint', 'double') AS is_number
    FROM cells
)
SELECT table_name, column_name, data_type,
    count(*) - 1 AS row_count,
    row_count - count(text) AS null_count,
    if(data_type = 'double', NULL, count(DISTINCT text)) AS distinct_count,
    min(TRY_CAST(text AS DOUBLE)) FILTER (is_number) AS min_number,
    max(TRY_CAST(text AS DOUBLE)) FILTER (is_number) AS max_number,
    min(text) FILTER (NOT is_number) AS min_text,
    max(text) FILTER (NOT is_number) AS max_text
FROM typed
GROUP BY table_name, column_name, data_type
