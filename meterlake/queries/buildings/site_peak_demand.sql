WITH latest AS (
    SELECT site_id, year(ts)::INTEGER AS year, month(ts)::INTEGER AS month, building_id, ts, kwh
    FROM {{finite_feed}}
    JOIN building_metadata USING (building_id)
    WHERE meter_type = 'electricity' AND site_id IS NOT NULL
    QUALIFY row_number() OVER (PARTITION BY building_id, ts ORDER BY received_at DESC, kwh DESC) = 1
), site_peaks AS (
    SELECT site_id, year, month, first(ts ORDER BY kwh DESC, ts) AS peak_ts,
        max(kwh) AS peak_kwh, avg(kwh) AS mean_kwh
    FROM (SELECT site_id, year, month, ts, round(sum(kwh), 6) AS kwh FROM latest GROUP BY ALL)
    GROUP BY ALL
), own_peaks AS (
    SELECT site_id, year, month, sum(kwh) AS separate_peaks_kwh
    FROM (SELECT site_id, year, month, building_id, max(kwh) AS kwh FROM latest GROUP BY ALL)
    GROUP BY ALL
)
SELECT site_id, year, month, peak_ts, peak_kwh, separate_peaks_kwh,
    mean_kwh / nullif(peak_kwh, 0) AS load_factor
FROM site_peaks
JOIN own_peaks USING (site_id, year, month)
