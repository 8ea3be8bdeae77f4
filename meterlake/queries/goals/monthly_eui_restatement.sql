WITH accepted AS (
    SELECT *, last_day(ts) + (8 - isodow(last_day(ts)))::INTEGER AS report_date
    FROM meter_readings
    WHERE meter_type = 'electricity' AND ts IS NOT NULL AND kwh >= 0
), hours AS (
    SELECT building_id, ts, report_date,
        first(kwh ORDER BY received_at DESC, kwh DESC) AS kwh,
        first(kwh ORDER BY received_at DESC, kwh DESC) FILTER (received_at::DATE <= report_date)
            AS reported
    FROM accepted
    GROUP BY ALL
), days AS (
    SELECT building_id, ts::DATE AS date, report_date,
        sum(kwh) AS current_kwh, sum(reported) AS reported_kwh,
        count(*) - count(reported) AS late, count(*) FILTER (kwh <> reported) AS corrected
    FROM hours
    GROUP BY ALL
)
SELECT site_id, year(date)::INTEGER AS year, month(date)::INTEGER AS month, report_date,
    sum(d.reported_kwh) AS reported_kwh,
    sum(d.current_kwh) AS current_kwh,
    365 * sum(d.reported_kwh) / sum(sqft) FILTER (d.reported_kwh IS NOT NULL) AS reported_eui,
    365 * sum(d.current_kwh) / sum(sqft) AS current_eui,
    sum(late)::BIGINT AS late_readings,
    sum(corrected)::BIGINT AS corrected_readings
FROM days d
JOIN building_metadata USING (building_id)
WHERE site_id IS NOT NULL AND sqft > 0
GROUP BY ALL
