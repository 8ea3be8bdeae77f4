WITH hours AS (
    SELECT building_id, ts, date, avg(kwh) AS kwh
    FROM {{finite_feed}}
    WHERE meter_type = 'electricity' AND date < DATE '2018-01-01'
    GROUP BY ALL
), recent AS (
    -- The day is a Monday, so it is forecast from the last three weekdays.
    SELECT building_id, hour(ts) AS hour,
        if(count(*) = 3, median(kwh), arg_max(kwh, date)) AS recent_kwh
    FROM (
        SELECT * FROM hours
        WHERE isodow(date) <= 5 AND ts = date_trunc('hour', ts)
        QUALIFY dense_rank() OVER (PARTITION BY building_id ORDER BY date DESC) <= 3
    )
    GROUP BY ALL
), coming AS (
    SELECT *, unnest(range(24)) AS hour
    FROM (
        SELECT building_id, avg(kwh) AS mean_kwh, max(date) AS last_reading_date
        FROM hours GROUP BY ALL
    )
)
SELECT building_id, TIMESTAMP '2018-01-01' + to_hours(hour) AS ts,
    coalesce(recent_kwh, mean_kwh) AS predicted_kwh, last_reading_date
FROM coming
LEFT JOIN recent USING (building_id, hour)
