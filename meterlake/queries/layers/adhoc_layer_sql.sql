WITH unresolved AS (
    SELECT b.site_id, category
    FROM {{work_order_table}}
    JOIN building_metadata b USING (building_id)
    WHERE status <> 'Closed'
), sites AS (
    SELECT site_id, sum(kwh) AS electricity_kwh, 365 * sum(kwh) / sum(sqft) AS eui
    FROM {{sized_building_days}}
    WHERE year = 2017 AND site_id IS NOT NULL
    GROUP BY ALL
)
SELECT site_id, electricity_kwh, eui, target_eui,
    electricity_kwh / (SELECT 8760 * avg(avg_active_power_kw) FROM {{household_metric_hourly}})
        AS household_years,
    (SELECT count(*) FROM unresolved u WHERE u.site_id = s.site_id) AS unresolved_tickets,
    (SELECT count(*) FROM efficiency_measures
     WHERE cat_lev1 IN (SELECT category FROM unresolved u WHERE u.site_id = s.site_id)
    ) AS applicable_measures
FROM sites s
LEFT JOIN site_targets USING (site_id)
