-- Tickets with copies of their texts in which only the ASCII letters are lower-cased.
SELECT *,
    translate(description, 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz')
        AS lower_description,
    translate(resolution_notes, 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz')
        AS lower_notes
FROM {{work_order_table}}
