WITH months AS (
    SELECT site_id, building_id, year, month, sum(total_kwh) AS kwh, count(*) AS days
    FROM {{metric_building_daily}}
    WHERE meter_type = 'electricity' AND site_id IS NOT NULL
    GROUP BY ALL
    HAVING isfinite(kwh)
), compared AS (
    SELECT m.*, prior.kwh / prior.days * m.days AS expected, m.kwh - expected AS change
    FROM months m
    JOIN months prior
        ON prior.building_id = m.building_id AND prior.month = m.month AND prior.year = m.year - 1
), sites AS (
    SELECT site_id, year, month, count(*) AS compared_buildings, sum(kwh) AS total_kwh,
        sum(expected) AS expected_kwh, 100 * sum(change) / nullif(sum(expected), 0) AS change_pct,
        first(building_id ORDER BY round(abs(change), 6) DESC, building_id) AS building_id,
        first(change ORDER BY round(abs(change), 6) DESC, building_id) AS building_change_kwh
    FROM compared
    GROUP BY site_id, year, month
)
SELECT *, (
    SELECT count(*) FROM {{work_order_table}} t
    WHERE t.building_id = s.building_id AND created_date <= last_day(make_date(s.year, s.month, 1))
        AND coalesce(closed_date >= greatest(created_date, make_date(s.year, s.month, 1)), true)
) AS open_tickets
FROM sites s
