SELECT household_id,
    period_start::TIMESTAMP AS month_start,
    year(period_start) AS year,
    monthname(period_start) AS month_name,
    * EXCLUDE (household_id, grain, period_start)
FROM {{household_periods}}
WHERE grain = 'month'
