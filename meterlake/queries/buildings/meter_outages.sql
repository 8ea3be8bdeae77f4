SELECT building_id, meter_type,
    lag(hour) OVER (PARTITION BY building_id, meter_type ORDER BY hour) + INTERVAL 1 HOUR
        AS gap_start,
    hour - INTERVAL 1 HOUR AS gap_end,
    date_diff('hour', gap_start, hour) AS missing_hours
FROM (
    SELECT DISTINCT building_id, meter_type, date_trunc('hour', ts) AS hour
    FROM meter_readings
    WHERE ts IS NOT NULL AND kwh >= 0
)
QUALIFY missing_hours > 0
