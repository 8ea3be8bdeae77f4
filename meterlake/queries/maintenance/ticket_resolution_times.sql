SELECT category, priority, count(*) AS closed_tickets, avg(days_open) AS mean_days,
    quantile_cont(days_open, 0.5) AS median_days, quantile_cont(days_open, 0.9) AS p90_days,
    max(days_open) AS max_days
FROM {{work_order_table}}
WHERE status = 'Closed' AND closed_date >= created_date
GROUP BY ALL
