-- Every raw minute row with its typed time and measures.
SELECT *,
    CASE WHEN regexp_full_match(trim(reading_date, ' '), '\d{1,2}/\d{1,2}/\d{4}')
          AND regexp_full_match(trim(reading_time, ' '), '([01]?\d|2[0-3]):[0-5]\d:[0-5]\d')
        THEN try_strptime(
            trim(reading_date, ' ') || ' ' || trim(reading_time, ' '), '%d/%m/%Y %H:%M:%S')
    END AS reading_ts,
    list_transform(
        [global_active_power, global_reactive_power, voltage, global_intensity,
         sub_metering_1, sub_metering_2, sub_metering_3],
        lambda text: CASE
            WHEN regexp_full_match(text, ' *[+-]?(\d+\.?\d*|\.\d+)([eE][+-]?\d+)? *')
            THEN TRY_CAST(text AS DOUBLE)
        END
    ) AS measures
FROM household_readings
