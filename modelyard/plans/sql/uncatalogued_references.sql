SELECT area, model, table_name, count(*) FILTER (NOT is_end) AS n_column_rows,
    count(*) FILTER (is_end) AS n_relationship_ends
FROM (
    SELECT area, model, table_name, false AS is_end FROM dict_columns
    UNION ALL SELECT area, model, unnest([from_table, to_table]), true FROM dict_relationships
) ANTI JOIN dict_tables USING (area, model, table_name)
WHERE table_name IS NOT NULL
GROUP BY ALL
