WITH singles AS (
    SELECT area, model, table_name, count(*) AS n_keys, min(field_name) AS single
    FROM (
        SELECT area, model, table_name, field_name FROM newest_field_values
        GROUP BY area, model, table_name, field_name, n_rows
        HAVING count(DISTINCT raw_value) = n_rows
    )
    GROUP BY ALL
),
unkeyed AS (
    SELECT * FROM newest_field_values ANTI JOIN singles USING (area, model, table_name) WHERE raw_value IS NOT NULL
),
pairs AS (
    SELECT area, model, table_name, min(pair) AS pair
    FROM (
        SELECT area, model, table_name, [a.field_name, b.field_name] AS pair
        FROM unkeyed AS a JOIN unkeyed AS b USING (area, model, table_name, row_id, n_rows)
        WHERE a.field_name < b.field_name
        GROUP BY area, model, table_name, pair, n_rows
        HAVING count(DISTINCT [a.raw_value, b.raw_value]) = n_rows
    )
    GROUP BY ALL
)
SELECT
    area, model, table_name, n_rows, coalesce(n_keys, 0) AS n_single_keys,
    coalesce(single, pair[1]) AS key_field_1, pair[2] AS key_field_2
FROM (SELECT area, model, table_name, count(*) AS n_rows FROM newest_export_rows GROUP BY ALL)
LEFT JOIN singles USING (area, model, table_name)
LEFT JOIN pairs USING (area, model, table_name)
