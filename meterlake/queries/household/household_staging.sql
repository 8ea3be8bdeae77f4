SELECT household_id, reading_ts,
    measures[1] AS global_active_power_kw,
    measures[2] AS global_reactive_power_kw,
    measures[3] AS voltage_v,
    measures[4] AS current_intensity_a,
    measures[5] AS sub_metering_1_wh,
    measures[6] AS sub_metering_2_wh,
    measures[7] AS sub_metering_3_wh,
    greatest(measures[1] * 1000 / 60 - measures[5] - measures[6] - measures[7], 0)
        AS sub_metering_unmetered_wh
FROM {{parsed_household_rows}}
WHERE reading_ts IS NOT NULL AND measures[1] IS NOT NULL
