WITH numbered AS (
    SELECT *, sum(regexp_matches(
        line, '^(measure |column |partition |annotation |changedProperty|formatString:|dataType:|lineageTag:)'
    )::INT) OVER (PARTITION BY area, model, rel_path ORDER BY line_no) AS block
    FROM table_files JOIN stripped_lines USING (area, model, rel_path)
),
blocks AS (
    SELECT area, model, table_name, list(line ORDER BY line_no) AS lines
    FROM numbered
    GROUP BY area, model, rel_path, table_name, block
    HAVING starts_with(lines[1], 'measure ')
),
headers AS (
    SELECT
        *,
        regexp_replace(lines[1][9:], '^[\t-\r\x1c-\x1f\x85\pZ]+|[\t-\r\x1c-\x1f\x85\pZ]+$', '', 'g') AS header,
        nullif(regexp_extract(header, '^(''(?:[^'']|'''')*'')(?:[^'']|$)', 1), '') AS quoted,
        coalesce(quoted, split_part(header, '=', 1)) AS name,
        regexp_replace(header[length(name) + 1:], '^[\t-\r\x1c-\x1f\x85\pZ]+|[\t-\r\x1c-\x1f\x85\pZ]+$', '', 'g')
            AS rest
    FROM blocks
),
bodies AS (
    SELECT *, [replace(regexp_replace(part, '^expression:', ''), '```', '') FOR part IN [rest] || lines[2:]] AS parts
    FROM headers
),
tidied AS (
    SELECT
        *,
        [regexp_replace(part, '^[\t-\r\x1c-\x1f\x85\pZ]+|[\t-\r\x1c-\x1f\x85\pZ]+$', '', 'g') FOR part IN parts]
            AS texts
    FROM bodies
)
SELECT
    area,
    model,
    table_name,
    coalesce(
        replace(quoted[2:-2], '''''', ''''),
        regexp_replace(name, '^[\t-\r\x1c-\x1f\x85\pZ]+|[\t-\r\x1c-\x1f\x85\pZ]+$', '', 'g')
    )
        AS measure_name,
    nullif(
        regexp_replace(
            array_to_string([text FOR text IN texts IF text != ''], ' '), '^[=\t-\r\x1c-\x1f\x85\pZ]+', ''
        ), ''
    ) AS dax
FROM tidied
