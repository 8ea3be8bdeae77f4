SELECT *
FROM {{household_metric_daily}}
JOIN (
    SELECT household_id, reading_ts::DATE AS date_day, max(received_at) AS last_received_at
    FROM {{parsed_household_rows}}
    WHERE measures[1] IS NOT NULL
    GROUP BY ALL
) USING (household_id, date_day)
