SELECT building_id, p.primaryspaceusage, quartile, eui, benchmark_eui,
    (eui - benchmark_eui) * sqft AS yearly_savings_kwh
FROM (
    SELECT *, max(eui) FILTER (quartile = 1) OVER (PARTITION BY primaryspaceusage) AS benchmark_eui
    FROM {{peer_eui_quartile}}
    WHERE primaryspaceusage IS NOT NULL AND isfinite(eui)
) p
JOIN building_metadata USING (building_id)
WHERE round(eui, 10) > round(benchmark_eui, 10)
