SELECT household_id, date_day, total_consumption_kwh, readings_count,
    round(total_consumption_kwh, 9) > 30 AS is_high_usage
FROM {{household_metric_daily}}
