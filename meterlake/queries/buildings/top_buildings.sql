SELECT building_id, sum(kwh) AS total_kwh
FROM meter_readings
WHERE meter_type = 'electricity' AND ts IS NOT NULL AND kwh >= 0
GROUP BY ALL
ORDER BY round(sum(kwh), 6) DESC, building_id
LIMIT 10
