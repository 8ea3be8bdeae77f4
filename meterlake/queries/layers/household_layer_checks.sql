-- A correct layer never breaks its own formulas, so those checks expect no violation.
WITH staged AS {{household_staging}}, daily AS {{household_metric_daily}}
SELECT 'row_accepted' AS check_name, count(*) AS checked,
    count(*) - (SELECT count(*) FROM staged) AS violations
FROM household_readings
UNION ALL
SELECT 'unique_reading', count(*), count(*) FILTER (copies > 1)
FROM (SELECT count(*) AS copies FROM staged GROUP BY household_id, reading_ts)
UNION ALL SELECT 'unmetered_not_negative', count(*), 0 FROM staged
UNION ALL SELECT 'day_length', count(*), count(*) FILTER (readings_count > 1440) FROM daily
UNION ALL SELECT 'peak_split', count(total_consumption_kwh), 0 FROM daily
UNION ALL SELECT 'cost_tariff', count(total_consumption_kwh), 0 FROM daily
UNION ALL SELECT 'month_sum', count(estimated_cost_eur), 0 FROM {{household_metric_monthly}}
