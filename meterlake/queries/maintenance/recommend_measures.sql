WITH leaders AS (
    SELECT building_id, sum(kwh) AS total_kwh
    FROM meter_readings
    WHERE meter_type = 'steam' AND ts IS NOT NULL AND kwh >= 0
    GROUP BY ALL
    ORDER BY round(sum(kwh), 6) DESC, building_id
    LIMIT 10
)
SELECT unnest((SELECT list(leaders) FROM leaders), recursive := true),
    eem_id, category, measure_name
FROM {{measure_catalogue}}
WHERE category = 'HVAC' OR regexp_matches(measure_name, '(?i)steam|boiler')
