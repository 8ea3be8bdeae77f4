SELECT household_id, year,
    round(sum(total_consumption_kwh)::DECIMAL(38, 9), 0)::DOUBLE AS total_kwh,
    round(sum(estimated_cost_eur)::DECIMAL(38, 9), 2)::DOUBLE AS total_cost_eur,
    sum(days_with_data)::BIGINT AS days_with_data
FROM {{household_metric_monthly}}
GROUP BY ALL
