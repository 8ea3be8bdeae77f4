SELECT year, month, site_id, meter_type,
    coalesce(round(TRY_CAST(total_kwh AS DECIMAL(38, 6)), 0)::DOUBLE, total_kwh) AS total_kwh,
    building_count,
    coalesce(
        round(TRY_CAST(monthly_kwh_per_sqft AS DECIMAL(38, 13)), 4)::DOUBLE, monthly_kwh_per_sqft
    ) AS monthly_kwh_per_sqft
FROM {{metric_site_monthly}}
WHERE meter_type = 'electricity'
