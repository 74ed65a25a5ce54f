WITH uses AS (
    SELECT area, model, ref_table AS owner, ref_name AS plain_name, true AS used
    FROM measure_references
    WHERE ref_kind = 'column'
    UNION SELECT area, model, lower(from_table), lower(from_column), true FROM dict_relationships
    UNION SELECT area, model, lower(to_table), lower(to_column), true FROM dict_relationships
)
SELECT area, model, table_name, column_name, plain_name,
    count(used) OVER (PARTITION BY area, model, table_name) = 0 AS table_unused
FROM (SELECT *, lower(table_name) AS owner FROM plain_columns) LEFT JOIN uses USING (area, model, owner, plain_name)
QUALIFY used IS NULL
