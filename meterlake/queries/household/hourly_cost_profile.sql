SELECT household_id, hour_of_day, avg_power_kw AS avg_kw, avg_cost_eur, avg_kitchen_wh,
    avg_climate_wh
FROM {{hourly_load_profile}}
