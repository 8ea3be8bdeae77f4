SELECT household_id, season, avg_daily_kwh, avg_daily_cost_eur, avg_peak_kwh, avg_offpeak_kwh
FROM {{seasonal_comparison}}
