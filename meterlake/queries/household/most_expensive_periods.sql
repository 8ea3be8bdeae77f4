WITH periods AS (
    SELECT household_id, grain, date_trunc(grain, date_day)::DATE AS period_start,
        sum(total_consumption_wh) / 1000 AS total_kwh
    FROM (SELECT *, unnest(['day', 'month']) AS grain FROM {{household_metric_hourly}})
    GROUP BY ALL
)
SELECT household_id, grain,
    row_number() OVER (
        PARTITION BY household_id, grain ORDER BY round(total_kwh, 9) DESC, period_start
    )::INTEGER AS cost_rank,
    period_start, total_kwh * 0.18 AS cost_eur, total_kwh
FROM periods
WHERE total_kwh IS NOT NULL
QUALIFY cost_rank <= if(grain = 'day', 10, 1)
