WITH measured AS (
    SELECT building_id, meter_type, date_trunc('hour', ts) AS hour_ts,
        first(kwh ORDER BY received_at DESC, kwh DESC) AS kwh
    FROM {{finite_feed}}
    GROUP BY ALL
), gaps AS (
    SELECT *, lead(kwh) OVER series AS next_kwh,
        date_diff('hour', hour_ts, lead(hour_ts) OVER series) AS span
    FROM measured
    WINDOW series AS (PARTITION BY building_id, meter_type ORDER BY hour_ts)
), missing AS (
    SELECT *, hour_ts + to_hours(step) AS ts
    FROM (SELECT *, unnest(range(1, least(span, 1000))) AS step FROM gaps)
), compared AS (
    SELECT *, ts + to_weeks(weeks) AS other_ts
    FROM (SELECT *, unnest([-4, -3, -2, -1, 1, 2, 3, 4]) AS weeks FROM missing WHERE span > 3)
)
SELECT building_id, meter_type, hour_ts AS ts, kwh, 'measured' AS origin FROM measured
UNION ALL
SELECT building_id, meter_type, ts, kwh + (next_kwh - kwh) * (step / span), 'interpolated'
FROM missing
WHERE span <= 3
UNION ALL
SELECT c.building_id, c.meter_type, ts, avg(m.kwh), 'profile'
FROM compared c
JOIN measured m ON m.building_id = c.building_id AND m.meter_type = c.meter_type
    AND m.hour_ts = c.other_ts
GROUP BY c.building_id, c.meter_type, ts
HAVING min(weeks) < 0 AND max(weeks) > 0
