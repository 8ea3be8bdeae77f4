WITH months AS {{metric_site_monthly}}
SELECT m.site_id, m.meter_type, m.year, m.month, m.total_kwh,
    p.total_kwh AS prior_kwh,
    m.total_kwh - p.total_kwh AS change_kwh,
    100 * change_kwh / nullif(prior_kwh, 0) AS change_pct
FROM months m
LEFT JOIN months p
    ON p.site_id IS NOT DISTINCT FROM m.site_id
    AND p.meter_type = m.meter_type AND p.month = m.month AND p.year = m.year - 1
