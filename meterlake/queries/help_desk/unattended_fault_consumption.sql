SELECT fault_id, f.building_id, first_reported, requests,
    count(date) FILTER (date < first_reported) AS days_before,
    count(date) FILTER (date >= first_reported) AS days_after,
    avg(total_kwh) FILTER (date < first_reported) AS avg_kwh_before,
    avg(total_kwh) FILTER (date >= first_reported) AS avg_kwh_after,
    avg_kwh_after - avg_kwh_before AS change_kwh
FROM {{reported_faults}} f
LEFT JOIN {{metric_building_daily}} d
    ON d.building_id = f.building_id AND meter_type = 'electricity'
    AND date BETWEEN first_reported - 14 AND first_reported + 13
WHERE outcome = 'No work order' AND first_reported IS NOT NULL
GROUP BY fault_id, f.building_id, first_reported, requests
