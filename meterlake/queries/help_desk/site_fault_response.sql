SELECT site_id, sum(requests)::BIGINT AS requests, count(*) AS faults,
    count(*) FILTER (outcome = 'No work order') AS without_work_order,
    count(*) FILTER (outcome = 'Unresolved') AS unresolved,
    count(*) FILTER (outcome = 'Reported after closing') AS reported_after_closing,
    avg(days_to_work_order) FILTER (days_to_work_order >= 0) AS mean_days_to_work_order
FROM {{reported_faults}} LEFT JOIN building_metadata USING (building_id)
GROUP BY site_id
