WITH days AS {{sized_building_days}}, months AS (
    SELECT site_id, year, month, sum(kwh) AS total_kwh,
        count(DISTINCT building_id) AS building_count, 365 * sum(kwh) / sum(sqft) AS eui
    FROM days
    WHERE site_id IS NOT NULL
    GROUP BY ALL
), compared AS (
    SELECT m.*,
        (SELECT 365 * sum(kwh) / sum(sqft) FROM days d
         WHERE d.site_id = m.site_id AND d.year = m.year AND d.month <= m.month) AS ytd_eui,
        (SELECT p.eui FROM months p
         WHERE p.site_id = m.site_id AND p.year = m.year - 1 AND p.month = m.month
        ) AS prior_year_eui
    FROM months m
)
SELECT *, round(ytd_eui, 10) <= target_eui AS ytd_meets_target
FROM compared
LEFT JOIN site_targets USING (site_id)
