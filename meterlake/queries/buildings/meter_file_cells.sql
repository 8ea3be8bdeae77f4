-- Every valid cell of the wide meter files, with the file and line that it stands in.
WITH fields AS (
    SELECT export_id, file_name, line_no,
        trim(split_part(line_text, ',', 1), ' ') AS first_field,
        unnest(string_split(line_text, ',')) AS field,
        generate_subscripts(string_split(line_text, ','), 1) AS position
    FROM meter_file_lines
    WHERE regexp_full_match(
        file_name,
        '(electricity|gas|hotwater|chilledwater|steam|water|irrigation|solar)_cleaned\.csv')
)
SELECT export_id, file_name, cell.line_no,
    CASE WHEN regexp_full_match(
            cell.first_field, '\d{4}-\d\d-\d\d ([01]\d|2[0-3]):[0-5]\d:[0-5]\d')
        THEN TRY_CAST(cell.first_field AS TIMESTAMP)
    END AS ts,
    header.field AS building_id,
    split_part(file_name, '_', 1) AS meter_type,
    TRY_CAST(cell.field AS DOUBLE) AS kwh
FROM fields cell
JOIN fields header USING (export_id, file_name, position)
WHERE header.line_no = 0 AND cell.line_no > 0 AND position > 1 AND kwh >= 0
    AND regexp_full_match(
        cell.field, '(?i) *([+-]?((\d+\.?\d*|\.\d+)(e[+-]?\d+)?|inf|infinity)|nan) *')
