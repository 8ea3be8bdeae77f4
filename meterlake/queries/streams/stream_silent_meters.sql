SELECT *,
    date_sub('hour', last_ts, max(last_ts) OVER (PARTITION BY source_site)) AS hours_behind,
    hours_behind > 24 AS is_silent
FROM (
    SELECT source_site, building_id, meter_type, max(ts) AS last_ts,
        first(kwh ORDER BY ts DESC, received_at DESC, kwh DESC) AS last_kwh
    FROM {{finite_feed}}
    GROUP BY ALL
)
