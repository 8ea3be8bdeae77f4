SELECT household_id, date_day,
    round(total_consumption_kwh::DECIMAL(38, 9), 2)::DOUBLE AS total_kwh,
    round(estimated_cost_eur::DECIMAL(38, 9), 2)::DOUBLE AS cost_eur,
    round(COLUMNS('peak_kwh$')::DECIMAL(38, 9), 2)::DOUBLE,
    readings_count
FROM {{highest_household_days}}
