SELECT
    area,
    model,
    rel_path,
    line_no,
    regexp_replace(raw_line, '^[\t-\r\x1c-\x1f\x85\pZ]+|[\t-\r\x1c-\x1f\x85\pZ]+$', '', 'g') AS line
FROM (
    SELECT area, model, rel_path, unnest(raw_lines) AS raw_line, generate_subscripts(raw_lines, 1) AS line_no
    FROM (SELECT *, regexp_split_to_array(content, '\r\n|\r|\n') AS raw_lines FROM model_files)
)
