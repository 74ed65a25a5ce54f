WITH marks AS (
    SELECT
        *,
        starts_with(line, 'fromColumn:') AS opens,
        regexp_replace(line[strpos(line, ':') + 1:], '^[\t-\r\x1c-\x1f\x85\pZ]+|[\t-\r\x1c-\x1f\x85\pZ]+$', '', 'g')
            AS target,
        regexp_extract(
            target, if(contains(target, '[') AND ends_with(target, ']'), '(?s)^(.*?)\.*\[', '(?s)^(.*)\.'), 1
        ) AS raw_table,
        regexp_extract(
            target, if(contains(target, '[') AND ends_with(target, ']'), '(?s)\[(.*)\]$', '\.([^.]*)$'), 1
        ) AS raw_column
    FROM stripped_lines
    WHERE rel_path = 'Model/relationships.tmdl' AND regexp_matches(line, '^(from|to)Column:')
),
ends AS (
    SELECT *, CASE
        WHEN regexp_matches(target, '(?s)\.|\[.*\]$') THEN list_transform(
            [raw_table, raw_column],
            lambda part: regexp_replace(
                regexp_replace(part, '^[\t-\r\x1c-\x1f\x85\pZ]+|[\t-\r\x1c-\x1f\x85\pZ]+$', '', 'g'),
                '(?s)^''(.*)''$',
                '\1'
            )
        )
        ELSE [target, '']
    END AS parent
    FROM marks
),
pairs AS (
    SELECT *, lag(if(opens AND target != '', parent, NULL)) OVER (PARTITION BY area, model ORDER BY line_no) AS child
    FROM ends
)
SELECT
    area,
    model,
    child[1] AS from_table,
    child[2] AS from_column,
    parent[1] AS to_table,
    parent[2] AS to_column,
    if(contains(from_table, 'LocalDateTable') OR contains(to_table, 'LocalDateTable'), 'tecnica', 'negocio')
        AS rel_class
FROM pairs
WHERE NOT opens AND child IS NOT NULL
