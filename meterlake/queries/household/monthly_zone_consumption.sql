SELECT household_id, year, month_name,
    round(kitchen_kwh::DECIMAL(38, 9), 1)::DOUBLE AS kitchen,
    round(laundry_kwh::DECIMAL(38, 9), 1)::DOUBLE AS laundry,
    round(climate_kwh::DECIMAL(38, 9), 1)::DOUBLE AS climate,
    round(unmetered_kwh::DECIMAL(38, 9), 1)::DOUBLE AS unmetered,
    round(total_consumption_kwh::DECIMAL(38, 9), 1)::DOUBLE AS total
FROM {{household_metric_monthly}}
QUALIFY row_number() OVER (PARTITION BY household_id ORDER BY month_start) <= 12
