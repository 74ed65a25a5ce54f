WITH marks AS (
    SELECT *, lag(line) OVER (PARTITION BY area, model, rel_path ORDER BY line_no) AS header
    FROM table_files JOIN stripped_lines USING (area, model, rel_path)
    WHERE NOT technical AND (starts_with(line, 'column ') OR contains(line, 'dataType:'))
)
SELECT
    area,
    model,
    table_name,
    regexp_replace(replace(header, 'column ', ''), '^[\t-\r\x1c-\x1f\x85\pZ]+|[\t-\r\x1c-\x1f\x85\pZ]+$', '', 'g')
        AS column_name,
    regexp_replace(split_part(line, 'dataType:', 2), '^[\t-\r\x1c-\x1f\x85\pZ]+|[\t-\r\x1c-\x1f\x85\pZ]+$', '', 'g')
        AS source_type,
    table_class
FROM marks
WHERE starts_with(header, 'column ') AND NOT starts_with(line, 'column ')
