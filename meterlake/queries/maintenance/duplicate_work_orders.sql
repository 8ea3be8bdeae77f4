WITH reports AS (
    SELECT work_order_id, building_id, created_date,
        array_to_string(regexp_extract_all(lower_description, '[^ \t\r\n]+'), ' ') AS words
    FROM {{lowercase_tickets}}
    WHERE work_order_id IS NOT NULL AND building_id IS NOT NULL AND created_date IS NOT NULL
        AND len(words) > 0
), originals AS (
    SELECT building_id, words, created_date, min(work_order_id) AS original_work_order_id
    FROM reports r
    WHERE NOT EXISTS (
        SELECT 1 FROM reports earlier
        WHERE earlier.building_id = r.building_id AND earlier.words = r.words
            AND r.created_date - earlier.created_date BETWEEN 1 AND 7
    )
    GROUP BY ALL
)
SELECT work_order_id, building_id, r.created_date, original_work_order_id,
    (r.created_date - o.created_date)::INTEGER AS days_after_original,
    count(*) OVER (PARTITION BY original_work_order_id) AS fault_tickets
FROM reports r
ASOF JOIN originals o USING (building_id, words, created_date)
QUALIFY work_order_id <> original_work_order_id
