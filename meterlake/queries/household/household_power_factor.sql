SELECT household_id, date_trunc('month', reading_ts)::DATE AS month_start,
    sum(kw) / 60 AS active_kwh, sum(kvar) / 60 AS reactive_kvarh, count(*) AS readings_count,
    count(*) FILTER (kw < 0.9 * sqrt(kw * kw + kvar * kvar)) AS poor_readings,
    sum(kw) / nullif(sqrt(sum(kw) * sum(kw) + sum(kvar) * sum(kvar)), 0) AS power_factor
FROM (
    SELECT *, global_active_power_kw AS kw, abs(global_reactive_power_kw) AS kvar
    FROM {{household_staging}}
)
WHERE kw >= 0 AND kvar IS NOT NULL
GROUP BY ALL
