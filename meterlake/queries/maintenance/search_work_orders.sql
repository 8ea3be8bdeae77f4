SELECT work_order_id, building_id, created_date, priority, status, description,
    contains(lower_description, 'chiller') IS TRUE AS in_description,
    contains(lower_notes, 'chiller') IS TRUE AS in_notes
FROM {{lowercase_tickets}}
WHERE in_description OR in_notes
