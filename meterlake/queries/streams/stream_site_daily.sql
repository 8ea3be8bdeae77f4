SELECT site_id, meter_type, date, sum(kwh) AS total_kwh, count(*) AS readings_count,
    count(*) FILTER (first_received > ts + INTERVAL 48 HOUR) AS late_readings
FROM (
    SELECT building_id, meter_type, date, ts, kwh, min(received_at) AS first_received
    FROM {{finite_feed}}
    GROUP BY ALL
)
LEFT JOIN building_metadata USING (building_id)
GROUP BY ALL
