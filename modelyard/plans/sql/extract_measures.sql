WITH numbered AS (
    SELECT
        *,
        starts_with(line, 'measure ') AS opens,
        sum(opens::INT) OVER (PARTITION BY area, model, rel_path ORDER BY line_no) AS block,
        if(contains(line, 'expression:'), split_part(line, 'expression:', 2), line) AS part
    FROM table_files JOIN stripped_lines USING (area, model, rel_path)
),
closed AS (
    SELECT * FROM numbered
    WHERE block > 0
    QUALIFY line_no <= min(line_no) FILTER (NOT opens AND ends_with(line, ')') AND NOT contains(line, 'expression:'))
        OVER (PARTITION BY area, model, rel_path, block)
),
blocks AS (
    SELECT
        area,
        model,
        table_name,
        replace(arg_min(line, line_no), 'measure ', '') AS name,
        string_agg(
            regexp_replace(part, '^[\t-\r\x1c-\x1f\x85\pZ]+|[\t-\r\x1c-\x1f\x85\pZ]+$', '', 'g'), ' ' ORDER BY line_no
        )
            FILTER (NOT opens) AS joined,
        regexp_split_to_array(joined, 'changedProperty|annotation|column |formatString|dataType')[1] AS formula
    FROM closed
    GROUP BY area, model, rel_path, table_name, block
)
SELECT
    area,
    model,
    table_name,
    regexp_replace(name, '^[\t-\r\x1c-\x1f\x85\pZ]+|[\t-\r\x1c-\x1f\x85\pZ]+$', '', 'g') AS measure_name,
    regexp_replace(formula, '^[=\t-\r\x1c-\x1f\x85\pZ]+|[\t-\r\x1c-\x1f\x85\pZ]+$', '', 'g') AS dax
FROM blocks
