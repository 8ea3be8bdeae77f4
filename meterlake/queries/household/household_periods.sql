-- Household days rolled up to both weeks and months.
SELECT household_id, grain, date_trunc(grain, date_day)::DATE AS period_start,
    sum(COLUMNS('_kwh$|_eur$')),
    avg(avg_voltage) AS avg_voltage,
    count(*) AS days_with_data
FROM (SELECT *, unnest(['week', 'month']) AS grain FROM {{household_metric_daily}})
GROUP BY ALL
