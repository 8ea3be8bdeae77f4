-- The electricity days of buildings with a positive area, which every EUI is made from.
SELECT building_id, site_id, primaryspaceusage, sqft, date, year, month, total_kwh AS kwh
FROM {{metric_building_daily}}
WHERE meter_type = 'electricity' AND sqft > 0
