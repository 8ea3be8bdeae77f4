WITH steam AS (
    SELECT building_id, year, sum(kwh) AS steam_kwh
    FROM {{metric_building_hourly}}
    WHERE meter_type = 'steam'
    GROUP BY ALL
)
SELECT s.building_id, s.year, s.steam_kwh,
    count(*) FILTER (year(created_date) = s.year) AS trap_tickets,
    max(created_date) AS last_trap_date,
    trap_tickets = 0 AS review_due
FROM steam s
LEFT JOIN {{lowercase_tickets}} t
    ON t.building_id = s.building_id AND year(created_date) <= s.year
    AND regexp_matches(lower_description, 'steam +trap')
GROUP BY s.building_id, s.year, s.steam_kwh
