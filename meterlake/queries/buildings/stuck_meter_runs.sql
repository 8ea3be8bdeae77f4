WITH flat_hours AS (
    SELECT building_id, meter_type, date_trunc('hour', ts) AS hour_ts, min(kwh) AS stuck_kwh
    FROM {{finite_feed}}
    GROUP BY ALL
    HAVING count(DISTINCT kwh) = 1 AND stuck_kwh > 0
), marked AS (
    SELECT *, lag((hour_ts + INTERVAL 1 HOUR, stuck_kwh)) OVER series
        IS DISTINCT FROM (hour_ts, stuck_kwh) AS starts
    FROM flat_hours
    WINDOW series AS (PARTITION BY building_id, meter_type ORDER BY hour_ts)
), numbered AS (
    SELECT *, count_if(starts) OVER (PARTITION BY building_id, meter_type ORDER BY hour_ts) AS run
    FROM marked
)
SELECT building_id, meter_type, stuck_kwh, min(hour_ts) AS start_ts, max(hour_ts) AS end_ts,
    count(*) AS stuck_hours
FROM numbered
GROUP BY building_id, meter_type, stuck_kwh, run
HAVING stuck_hours >= 12
