-- The reports read the staged files wherever they name the feed.
WITH meter_readings AS MATERIALIZED {{meter_file_staging}},
reports (report, key, figures) AS (
    SELECT 'building_eui_ranking', [building_id], MAP {
        'sqft': sqft, 'total_kwh_2016_2017': total_kwh_2016_2017,
        'total_kwh_per_sqft': total_kwh_per_sqft, 'annual_kwh_per_sqft': annual_kwh_per_sqft}
    FROM {{building_eui_ranking}}
    UNION ALL
    SELECT 'building_hourly_profile', [hour::VARCHAR, primaryspaceusage],
        MAP {'avg_kwh': avg_kwh, 'sample_count': sample_count}
    FROM {{building_hourly_profile}}
    UNION ALL
    SELECT 'meter_mix', [site_id, meter_type],
        MAP {'total_kwh': total_kwh, 'pct_of_site_total': pct_of_site_total}
    FROM {{meter_mix}}
    UNION ALL
    SELECT 'site_monthly_trend', [site_id, year::VARCHAR, month::VARCHAR], MAP {
        'total_kwh': total_kwh, 'building_count': building_count,
        'monthly_kwh_per_sqft': monthly_kwh_per_sqft}
    FROM {{site_monthly_trend}}
    UNION ALL
    SELECT 'top_buildings', [building_id], MAP {'total_kwh': total_kwh} FROM {{top_buildings}}
    UNION ALL
    SELECT 'site_eui_ranking', [site_id], MAP {'eui': eui} FROM {{site_eui_ranking}}
    UNION ALL
    SELECT 'building_weekday_load', [weekday_type], MAP {'avg_hourly_kwh': avg_hourly_kwh}
    FROM {{building_weekday_load}}
    UNION ALL
    SELECT 'site_target_status', [site_id], MAP {
        'eui': eui, 'target_eui': target_eui, 'gap': gap, 'meets_target': meets_target::DOUBLE}
    FROM {{site_target_status}}
    UNION ALL
    SELECT 'at_risk_buildings', [building_id], MAP {
        'eui': eui, 'target_eui': target_eui,
        'urgent_tickets': urgent_tickets, 'urgent_hvac_tickets': urgent_hvac_tickets}
    FROM {{at_risk_buildings}}
    UNION ALL
    SELECT 'work_order_period_consumption', [work_order_id],
        MAP {'total_kwh': total_kwh, 'days_with_data': days_with_data}
    FROM {{work_order_period_consumption}}
)
SELECT report, key[1] AS key_1, key[2] AS key_2, key[3] AS key_3,
    unnest(map_keys(figures)) AS measure, unnest(map_values(figures)) AS value
FROM reports
