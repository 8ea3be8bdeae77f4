WITH totals AS (
    SELECT site_id, meter_type, sum(kwh) AS total_kwh
    FROM {{metric_building_hourly}}
    GROUP BY ALL
), shares AS (
    SELECT *, 100 * total_kwh / nullif(sum(total_kwh) OVER (PARTITION BY site_id), 0) AS share
    FROM totals
)
SELECT site_id, meter_type, total_kwh,
    coalesce(round(TRY_CAST(share AS DECIMAL(38, 10)), 1)::DOUBLE, share) AS pct_of_site_total
FROM shares
