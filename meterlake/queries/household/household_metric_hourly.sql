SELECT household_id,
    date_trunc('hour', reading_ts) AS hour_ts,
    reading_ts::DATE AS date_day,
    hour(reading_ts) AS hour_of_day,
    sum(sub_metering_1_wh) AS kitchen_wh,
    sum(sub_metering_2_wh) AS laundry_wh,
    sum(sub_metering_3_wh) AS climate_wh,
    sum(sub_metering_unmetered_wh) AS unmetered_wh,
    kitchen_wh + laundry_wh + climate_wh + unmetered_wh AS total_consumption_wh,
    total_consumption_wh / 1000 * 0.18 AS estimated_cost_eur,
    avg(voltage_v) AS avg_voltage,
    max(current_intensity_a) AS max_current_a,
    avg(global_active_power_kw) AS avg_active_power_kw,
    count(*) AS readings_count
FROM {{household_staging}}
GROUP BY household_id, hour_ts, date_day, hour_of_day
