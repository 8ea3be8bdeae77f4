SELECT household_id, date_trunc('month', hour_ts)::TIMESTAMP AS month_start,
    sum(kwh) AS total_kwh,
    sum(kwh) * 0.18 AS old_cost_eur,
    sum(kwh) * 0.25 AS new_cost_eur,
    sum(if(hour_of_day BETWEEN 6 AND 21, kwh, 0)) AS old_peak_kwh,
    sum(if(hour_of_day BETWEEN 7 AND 22, kwh, 0)) AS new_peak_kwh
FROM (SELECT *, total_consumption_wh / 1000 AS kwh FROM {{household_metric_hourly}})
GROUP BY ALL
