SELECT * EXCLUDE (reading_ts, measures),
    if(reading_ts IS NULL, 'invalid_timestamp', 'missing_active_power') AS reject_reason
FROM {{parsed_household_rows}}
WHERE reading_ts IS NULL OR measures[1] IS NULL
