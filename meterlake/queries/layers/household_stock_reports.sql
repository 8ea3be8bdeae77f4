WITH labelled AS (
    SELECT 1 AS report, strftime(strptime(year || month_name, '%Y%B'), '%Y-%m') AS label,
        to_json(r) AS figures
    FROM {{monthly_zone_consumption}} r
    UNION ALL SELECT 2, season, to_json(r) FROM {{seasonal_averages}} r
    UNION ALL SELECT 3, weekday_type, to_json(r) FROM {{weekday_vs_weekend}} r
    UNION ALL SELECT 4, hour_of_day::VARCHAR, to_json(r) FROM {{hourly_cost_profile}} r
    UNION ALL SELECT 5, date_day::VARCHAR, to_json(r) FROM {{top_consumption_days}} r
    UNION ALL SELECT 6, date_day::VARCHAR, to_json(r) FROM {{voltage_anomaly_days}} r
    UNION ALL SELECT 7, year::VARCHAR, to_json(r) FROM {{yearly_totals}} r
)
SELECT report, (figures ->> 'household_id')::BIGINT AS household_id, label, measure,
    (figures ->> measure)::DOUBLE AS value
FROM (SELECT *, unnest(json_keys(figures)) AS measure FROM labelled)
WHERE measure NOT IN
    ('household_id', 'year', 'month_name', 'season', 'weekday_type', 'hour_of_day', 'date_day')
