SELECT household_id, hour_of_day,
    round(avg(avg_active_power_kw)::DECIMAL(38, 12), 3)::DOUBLE AS avg_power_kw,
    round(avg(kitchen_wh)::DECIMAL(38, 9), 1)::DOUBLE AS avg_kitchen_wh,
    round(avg(laundry_wh)::DECIMAL(38, 9), 1)::DOUBLE AS avg_laundry_wh,
    round(avg(climate_wh)::DECIMAL(38, 9), 1)::DOUBLE AS avg_climate_wh,
    round(avg(unmetered_wh)::DECIMAL(38, 9), 1)::DOUBLE AS avg_unmetered_wh,
    round(avg(estimated_cost_eur)::DECIMAL(38, 12), 4)::DOUBLE AS avg_cost_eur
FROM {{household_metric_hourly}}
GROUP BY ALL
