WITH RECURSIVE reports AS MATERIALIZED (
    SELECT row_number() OVER () AS report, * EXCLUDE (description),
        list_distinct(regexp_extract_all(lower(description), '[\p{L}\p{M}\p{N}]+')) AS words
    FROM (
        SELECT request_id, nullif(building_id, '') AS building_id, created_at,
            created_at::DATE AS created_date, description
        FROM service_requests WHERE request_id IS NOT NULL
        UNION ALL BY NAME
        SELECT work_order_id, building_id, created_date, closed_date, status, description
        FROM {{work_order_table}} WHERE work_order_id IS NOT NULL)
), matches AS MATERIALIZED (
    SELECT a.report AS one, b.report AS other
    FROM reports a JOIN reports b
        ON a.building_id = b.building_id AND abs(a.created_date - b.created_date) <= 21
    WHERE len(list_intersect(a.words, b.words))
        / nullif(len(list_distinct(a.words || b.words)), 0) >= 0.6
), chains(report, reached) AS (
    SELECT report, report FROM reports
    UNION SELECT report, other FROM chains JOIN matches ON reached = one
)
SELECT * FROM reports
JOIN (SELECT report, min(reached) AS fault FROM chains GROUP BY report) USING (report)
