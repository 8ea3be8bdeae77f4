-- The join repeats each day once per hour with readings, which is its weight.
SELECT household_id, season,
    round(avg(total_consumption_kwh)::DECIMAL(38, 11), 2)::DOUBLE AS avg_daily_kwh,
    round(avg(estimated_cost_eur)::DECIMAL(38, 11), 2)::DOUBLE AS avg_daily_cost_eur,
    round(avg(kitchen_kwh)::DECIMAL(38, 11), 2)::DOUBLE AS avg_kitchen_kwh,
    round(avg(laundry_kwh)::DECIMAL(38, 11), 2)::DOUBLE AS avg_laundry_kwh,
    round(avg(climate_kwh)::DECIMAL(38, 11), 2)::DOUBLE AS avg_climate_kwh,
    round(avg(peak_kwh)::DECIMAL(38, 11), 2)::DOUBLE AS avg_peak_kwh,
    round(avg(offpeak_kwh)::DECIMAL(38, 11), 2)::DOUBLE AS avg_offpeak_kwh,
    count(*) AS days_sampled
FROM {{household_metric_daily}} days
JOIN {{household_dim_time}} hours USING (household_id, date_day)
GROUP BY ALL
