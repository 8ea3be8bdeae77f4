WITH from_files AS (
    SELECT building_id, meter_type, ts,
        first(kwh ORDER BY export_id DESC, line_no DESC, kwh DESC) AS file_kwh
    FROM {{meter_file_cells}}
    WHERE ts IS NOT NULL AND isfinite(kwh)
    GROUP BY ALL
)
SELECT building_id, meter_type,
    count(kwh) AS feed_rows,
    count(*) - count(kwh) AS inserted_rows,
    count(kwh + file_kwh) AS matched_rows,
    count(*) FILTER (round(abs(kwh - file_kwh), 10) > 1e-6) AS conflicting_rows,
    sum(coalesce(kwh, file_kwh)) AS total_kwh
FROM {{meter_readings_upsert}}
FULL JOIN from_files USING (building_id, meter_type, ts)
GROUP BY ALL
