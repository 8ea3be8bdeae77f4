SELECT building_id, primaryspaceusage, eui,
    count(*) OVER (PARTITION BY primaryspaceusage) AS peer_count,
    ntile(4) OVER (PARTITION BY primaryspaceusage ORDER BY round(eui, 10), building_id)::INTEGER
        AS quartile
FROM {{annual_eui}}
WHERE year = 2017
