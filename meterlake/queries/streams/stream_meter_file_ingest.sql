WITH files AS (
    SELECT export_id, file_name,
        bool_or(line_no = 0) AND regexp_full_match(
            file_name,
            '(electricity|gas|hotwater|chilledwater|steam|water|irrigation|solar)_cleaned\.csv'
        ) AS is_loaded,
        max(len(string_split(line_text, ',')) - 1) FILTER (line_no = 0) AS commas,
        count(*) FILTER (line_no > 0) AS later_lines
    FROM meter_file_lines
    GROUP BY export_id, file_name
), staged AS (
    SELECT export_id, file_name, count(*) AS cells FROM {{meter_file_cells}} GROUP BY ALL
)
SELECT export_id, file_name, is_loaded,
    if(is_loaded, commas, 0) AS building_columns,
    if(is_loaded, later_lines, 0) AS data_lines,
    coalesce(cells, 0) AS staged_rows,
    building_columns * data_lines - staged_rows AS skipped_cells
FROM files
LEFT JOIN staged USING (export_id, file_name)
