WITH outside AS (
    SELECT household_id, if(voltage_v < 220, 'low', 'high') AS side, reading_ts, voltage_v
    FROM {{household_staging}}
    WHERE voltage_v NOT BETWEEN 220 AND 240
), marked AS (
    SELECT *, reading_ts - lag(reading_ts)
        OVER (PARTITION BY household_id, side ORDER BY reading_ts) AS gap
    FROM outside
), numbered AS (
    SELECT *, count(*) FILTER (gap > INTERVAL 5 MINUTE)
        OVER (PARTITION BY household_id, side ORDER BY reading_ts) AS episode
    FROM marked
)
SELECT household_id, side, min(reading_ts) AS start_ts, max(reading_ts) AS end_ts,
    count(*) AS readings_count, if(side = 'low', min(voltage_v), max(voltage_v)) AS worst_voltage
FROM numbered
GROUP BY household_id, side, episode
