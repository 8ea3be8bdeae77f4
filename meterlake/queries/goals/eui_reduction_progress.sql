WITH days AS (
    SELECT * FROM {{sized_building_days}} WHERE year IN (2016, 2017)
), scoped AS (
    SELECT 'site' AS scope, site_id, year, kwh, sqft FROM days WHERE site_id IS NOT NULL
    UNION ALL SELECT 'portfolio', NULL, year, kwh, sqft FROM days
    UNION ALL SELECT 'portfolio', NULL, NULL, NULL, NULL
)
SELECT scope, site_id,
    365 * sum(kwh) FILTER (year = 2016) / sum(sqft) FILTER (year = 2016) AS baseline_eui,
    365 * sum(kwh) FILTER (year = 2017) / sum(sqft) FILTER (year = 2017) AS eui,
    1 - eui / nullif(baseline_eui, 0) AS reduction,
    round(reduction, 11) >= 0.2 AS meets_goal
FROM scoped
GROUP BY scope, site_id
