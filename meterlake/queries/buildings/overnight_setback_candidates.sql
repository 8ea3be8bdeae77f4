SELECT *, night_kwh / business_kwh AS night_ratio, round(night_ratio, 11) > 0.8 AS is_candidate
FROM (
    SELECT building_id, site_id, primaryspaceusage,
        avg(kwh) FILTER (hour NOT BETWEEN 6 AND 21) AS night_kwh,
        avg(kwh) FILTER (is_business_hours) AS business_kwh
    FROM {{metric_building_hourly}}
    WHERE meter_type = 'electricity' AND isfinite(kwh)
    GROUP BY ALL
)
WHERE night_kwh IS NOT NULL AND business_kwh > 0
