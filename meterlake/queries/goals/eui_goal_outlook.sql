WITH days AS (
    SELECT building_id, site_id, date, year, avg_hourly_kwh AS load
    FROM {{metric_building_daily}}
    WHERE meter_type = 'electricity' AND sqft > 0
), pairs AS (
    SELECT new.site_id, new.load AS new_load, old.load AS old_load
    FROM days new
    JOIN days old ON old.building_id = new.building_id AND old.date = new.date - 364
    WHERE new.year = 2017 AND old.year = 2016
), trends AS (
    SELECT scope, p.site_id, baseline_eui, eui, count(new_load) AS paired_days,
        sum(new_load) / nullif(sum(old_load), 0) AS yearly_ratio
    FROM {{eui_reduction_progress}} p
    LEFT JOIN pairs ON scope = 'portfolio' OR pairs.site_id = p.site_id
    GROUP BY ALL
)
SELECT *, eui * yearly_ratio AS projected_eui, 0.8 * baseline_eui AS goal_eui,
    CASE WHEN isfinite(projected_eui) AND isfinite(goal_eui)
        THEN round(projected_eui - goal_eui, 10) <= 0 END AS is_on_track
FROM trends
