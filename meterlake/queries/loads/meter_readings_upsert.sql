SELECT building_id, meter_type, ts, kwh, received_at
FROM meter_readings
WHERE ts IS NOT NULL AND kwh >= 0
QUALIFY row_number() OVER (
    PARTITION BY building_id, meter_type, ts ORDER BY received_at DESC, kwh DESC
) = 1
