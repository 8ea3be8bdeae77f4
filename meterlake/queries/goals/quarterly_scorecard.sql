WITH quarters AS (
    SELECT *, last_day(first_day + INTERVAL 2 MONTH) AS last_day
    FROM (
        SELECT *, unnest(range(DATE '2016-01-01', DATE '2018-01-01', INTERVAL 3 MONTH))::DATE
            AS first_day
        FROM site_targets
    )
), intensity AS (
    SELECT site_id, date_trunc('quarter', date)::DATE AS first_day,
        365 * sum(kwh) / sum(sqft) AS eui
    FROM {{sized_building_days}}
    GROUP BY ALL
), tickets AS (
    SELECT b.site_id, created_date, closed_date, priority, category
    FROM {{work_order_table}}
    JOIN building_metadata b USING (building_id)
)
SELECT site_id, year(first_day)::INTEGER AS year, quarter(first_day)::INTEGER AS quarter,
    eui, target_eui, round(eui, 10) <= target_eui AS meets_target,
    count(*) FILTER (created_date BETWEEN first_day AND last_day) AS tickets_opened,
    count(*) FILTER (closed_date BETWEEN first_day AND last_day) AS tickets_closed,
    count(*) FILTER (
        priority = 'Critical' AND category = 'HVAC' AND last_day - created_date > 30
        AND (closed_date IS NULL OR closed_date > last_day)
    ) AS overdue_critical_hvac
FROM quarters
LEFT JOIN intensity USING (site_id, first_day)
LEFT JOIN tickets USING (site_id)
GROUP BY ALL
