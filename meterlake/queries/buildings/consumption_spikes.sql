WITH days AS (
    SELECT building_id, meter_type, date, sum(kwh) AS total_kwh FROM {{finite_feed}} GROUP BY ALL
), series AS (
    SELECT building_id, meter_type, avg(total_kwh) AS mean_kwh, stddev_samp(total_kwh) AS stddev_kwh
    FROM days
    GROUP BY ALL
)
SELECT *, (total_kwh - mean_kwh) / stddev_kwh AS z_score
FROM days
JOIN series USING (building_id, meter_type)
WHERE stddev_kwh >= 1e-6 AND round(abs(z_score), 11) > 3
