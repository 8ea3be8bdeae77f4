SELECT household_id, date_day,
    sum(kitchen_wh) / 1000 AS kitchen_kwh,
    sum(laundry_wh) / 1000 AS laundry_kwh,
    sum(climate_wh) / 1000 AS climate_kwh,
    sum(unmetered_wh) / 1000 AS unmetered_kwh,
    sum(kwh) AS total_consumption_kwh,
    sum(kwh) * 0.18 AS estimated_cost_eur,
    sum(if(is_peak, kwh, 0)) AS peak_kwh,
    sum(if(is_peak, 0, kwh)) AS offpeak_kwh,
    avg(avg_voltage) AS avg_voltage,
    max(max_current_a) AS max_current_a,
    sum(readings_count)::BIGINT AS readings_count
FROM (
    SELECT *, total_consumption_wh / 1000 AS kwh, hour_of_day BETWEEN 6 AND 21 AS is_peak
    FROM {{household_metric_hourly}}
)
GROUP BY ALL
