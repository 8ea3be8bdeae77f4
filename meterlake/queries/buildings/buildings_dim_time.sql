SELECT ts, ts::DATE AS date,
    year(ts)::INTEGER AS year,
    month(ts)::INTEGER AS month,
    day(ts)::INTEGER AS day,
    hour(ts)::INTEGER AS hour,
    dayofweek(ts)::INTEGER AS weekday_num,
    dayname(ts) AS weekday_name,
    if(isodow(ts) > 5, 'Weekend', 'Weekday') AS weekday_type,
    ['Winter', 'Spring', 'Summer', 'Autumn'][quarter(ts + INTERVAL 1 MONTH)] AS season,
    hour(ts) BETWEEN 8 AND 17 AND isodow(ts) <= 5 AS is_business_hours
FROM (SELECT DISTINCT ts FROM meter_readings WHERE ts IS NOT NULL AND kwh >= 0)
