SELECT i.work_order_id, i.building_id,
    TRY_CAST(regexp_extract(resolution_notes, '(\d+(\.\d+)?) ?%', 1) AS DOUBLE) AS claimed_pct,
    0 - change_pct AS measured_pct,
    round(measured_pct, 10) >= claimed_pct AS is_confirmed
FROM {{maintenance_impact}} i
JOIN {{work_order_table}} t ON t.work_order_id IS NOT DISTINCT FROM i.work_order_id
WHERE claimed_pct IS NOT NULL
