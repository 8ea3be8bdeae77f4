-- Each household's ten days of highest consumption, unrounded.
SELECT *
FROM {{household_metric_daily}}
QUALIFY row_number() OVER (
    PARTITION BY household_id ORDER BY round(total_consumption_kwh, 9) DESC NULLS LAST, date_day
) <= 10
