SELECT household_id, year, month_name,
    round(COLUMNS('^(kitchen|laundry|climate|unmetered)_kwh$')::DECIMAL(38, 9), 2)::DOUBLE,
    round(total_consumption_kwh::DECIMAL(38, 9), 2)::DOUBLE AS total_kwh,
    round(estimated_cost_eur::DECIMAL(38, 9), 2)::DOUBLE AS cost_eur
FROM {{household_metric_monthly}}
