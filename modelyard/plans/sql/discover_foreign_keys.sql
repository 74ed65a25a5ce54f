WITH distinct_values AS (
    SELECT *, count(*) OVER (PARTITION BY area, model, table_name, field_name) AS n_values
    FROM (SELECT DISTINCT * EXCLUDE (row_id) FROM newest_field_values WHERE raw_value IS NOT NULL)
)
SELECT
    area, model, child.table_name AS child_table, child.field_name AS child_field,
    parent.table_name AS parent_table, parent.field_name AS parent_field,
    child.n_values, count(*) AS n_matched, count(*) / child.n_values AS containment
FROM distinct_values AS child JOIN distinct_values AS parent USING (area, model, raw_value)
WHERE child.table_name != parent.table_name AND child.n_values >= 3 AND parent.n_values = parent.n_rows
GROUP BY area, model, child_table, child_field, parent_table, parent_field, child.n_values
HAVING 10 * count(*) >= 9 * child.n_values
