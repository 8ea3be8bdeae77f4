SELECT * EXCLUDE (grain) RENAME (period_start AS week_start)
FROM {{household_periods}}
WHERE grain = 'week'
