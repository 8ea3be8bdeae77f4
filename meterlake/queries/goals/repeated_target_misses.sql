SELECT building_id, latest.site_id, target_eui, prior.eui AS prior_year_eui, latest.eui,
    100 * (latest.eui - prior.eui) / nullif(prior.eui, 0) AS change_pct
FROM {{annual_eui}} latest
JOIN site_targets USING (site_id)
JOIN {{annual_eui}} prior USING (building_id)
WHERE latest.year = 2017 AND round(latest.eui, 10) > target_eui
    AND prior.year = 2016 AND round(prior.eui, 10) > target_eui
