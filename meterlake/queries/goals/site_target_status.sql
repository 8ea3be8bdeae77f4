SELECT site_id, eui, target_eui, eui - target_eui AS gap,
    round(eui, 10) <= target_eui AS meets_target
FROM (
    SELECT site_id, 365 * sum(kwh) / sum(sqft) AS eui
    FROM {{sized_building_days}}
    WHERE year = 2017
    GROUP BY ALL
)
JOIN site_targets USING (site_id)
WHERE target_eui IS NOT NULL
