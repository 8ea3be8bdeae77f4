WITH due AS (
    SELECT building_id, created_date, if(closed_date >= created_date, closed_date, NULL) AS closed
    FROM {{work_order_table}}
    WHERE category = 'HVAC' AND priority IN ('High', 'Critical')
        AND created_date <= DATE '2017-06-30'
)
SELECT site_id,
    count(*) FILTER (closed <= DATE '2017-06-30') AS closed_in_time,
    count(*) FILTER (closed > DATE '2017-06-30') AS closed_late,
    count(created_date) - count(closed) AS not_closed,
    closed_in_time = count(created_date) AS meets_goal
FROM due
FULL JOIN building_metadata USING (building_id)
GROUP BY site_id
