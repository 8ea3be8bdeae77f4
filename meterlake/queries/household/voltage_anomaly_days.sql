SELECT *
FROM (
    SELECT household_id, date_day,
        round(d.avg_voltage::DECIMAL(38, 9), 1)::DOUBLE AS avg_voltage,
        round(total_consumption_kwh::DECIMAL(38, 9), 1)::DOUBLE AS total_kwh
    FROM {{household_metric_daily}} d
    WHERE round(d.avg_voltage, 9) NOT BETWEEN 220 AND 240
)
QUALIFY row_number() OVER (PARTITION BY household_id ORDER BY avg_voltage, date_day) <= 10
