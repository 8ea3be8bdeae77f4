WITH readings AS (
    SELECT t.*, voltage_v, current_intensity_a,
        coalesce(sub_metering_1_wh, 0) / 1000 AS kitchen,
        coalesce(sub_metering_2_wh, 0) / 1000 AS laundry,
        coalesce(sub_metering_3_wh, 0) / 1000 AS climate,
        sub_metering_unmetered_wh / 1000 AS unmetered,
        kitchen + laundry + climate + unmetered AS total
    FROM {{household_staging}} s
    JOIN {{household_dim_time}} t
        ON s.household_id = t.household_id
        AND s.reading_ts::DATE = t.date_day
        AND hour(s.reading_ts) = t.hour_of_day
), sliced AS (
    SELECT *,
        unnest(['date_day', 'year', 'month_name', 'day_of_week_name', 'hour_of_day', 'peak_period',
                'season', 'weekday_type', 'season,weekday_type,peak_period']) AS dimensions,
        unnest([date_day::VARCHAR, year::VARCHAR, month_name, day_of_week_name,
                hour_of_day::VARCHAR, peak_period, season, weekday_type,
                concat_ws(',', season, weekday_type, peak_period)]) AS member
    FROM readings
)
SELECT dimensions, member,
    sum(kitchen) AS kitchen_consumption,
    sum(laundry) AS laundry_consumption,
    sum(climate) AS climate_consumption,
    sum(unmetered) AS unmetered_consumption,
    sum(total) AS total_consumption,
    sum(total) * 0.18 AS estimated_cost,
    sum(if(peak_period = 'Peak', total, 0)) AS peak_consumption,
    sum(if(peak_period = 'Peak', 0, total)) AS offpeak_consumption,
    avg(voltage_v) AS avg_voltage,
    max(current_intensity_a) AS max_current
FROM sliced
GROUP BY ALL
