SELECT household_id, date_day,
    year(date_day) AS year,
    month(date_day) AS month_num,
    monthname(date_day) AS month_name,
    dayofweek(date_day) AS day_of_week_num,
    dayname(date_day) AS day_of_week_name,
    hour_of_day,
    if(hour_of_day BETWEEN 6 AND 21, 'Peak', 'Off-Peak') AS peak_period,
    ['Winter', 'Spring', 'Summer', 'Autumn'][quarter(date_day + INTERVAL 1 MONTH)] AS season,
    if(isodow(date_day) > 5, 'Weekend', 'Weekday') AS weekday_type
FROM {{household_metric_hourly}}
