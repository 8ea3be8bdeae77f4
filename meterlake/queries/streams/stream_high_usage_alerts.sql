SELECT household_id, date_day,
    sum(total_consumption_wh) / 1000 AS total_consumption_kwh,
    min(hour_of_day::INTEGER) FILTER (round(running_wh, 6) > 30000) AS crossed_hour
FROM (
    SELECT *, sum(total_consumption_wh) OVER (
        PARTITION BY household_id, date_day ORDER BY hour_of_day
    ) AS running_wh
    FROM {{household_metric_hourly}}
)
GROUP BY ALL
HAVING round(total_consumption_kwh, 9) > 30
