-- Every exported ticket and every later change, typed. The export has no update_id.
SELECT *, coalesce(closed_date, DATE '2018-03-01') - created_date AS days_open
FROM (
    SELECT update_id, changed_at,
        nullif(COLUMNS(* EXCLUDE (update_id, changed_at, sqft, created_date, closed_date)), ''),
        TRY_CAST(regexp_extract(sqft, '^ *[+-]?(\d+\.?\d*|\.\d+)([eE][+-]?\d+)? *$') AS DOUBLE)
            AS sqft,
        TRY_CAST(regexp_extract(COLUMNS('_date$'), '^ *\d{4}-\d\d-\d\d *$') AS DATE)
    FROM (SELECT * FROM work_orders UNION ALL BY NAME SELECT * FROM work_order_updates)
)
