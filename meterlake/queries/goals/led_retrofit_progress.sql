SELECT site_id, count(*) AS education_buildings,
    count(*) FILTER (is_retrofitted) AS retrofitted_buildings,
    avg(is_retrofitted::INTEGER) AS retrofitted_share
FROM (
    SELECT site_id, EXISTS (
        SELECT 1 FROM {{lowercase_tickets}} t
        WHERE t.building_id = b.building_id AND category = 'Lighting' AND status = 'Closed'
            AND closed_date <= DATE '2017-06-30'
            AND list_contains(regexp_extract_all(lower_notes, '[a-z0-9]+'), 'led')
    ) AS is_retrofitted
    FROM building_metadata b
    WHERE primaryspaceusage = 'Education'
)
GROUP BY ALL
