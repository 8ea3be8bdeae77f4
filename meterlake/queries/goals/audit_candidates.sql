SELECT building_id, site_id, eui, target_eui, 100 * (eui / target_eui - 1) AS excess_pct
FROM {{annual_eui}}
JOIN site_targets USING (site_id)
WHERE year = 2017 AND target_eui > 0 AND round(excess_pct, 9) > 20
