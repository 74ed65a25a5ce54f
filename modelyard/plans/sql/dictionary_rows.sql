SELECT area, model, relation, nullif(COLUMNS(* EXCLUDE (area, model, relation)), '')
FROM (
    SELECT area, model, 'columns' AS relation, table_name, column_name AS item_name, source_type AS detail,
        NULL AS to_table, NULL AS to_column
    FROM dict_columns
    UNION ALL SELECT area, model, 'tables', table_name, NULL, table_class, NULL, NULL FROM dict_tables
    UNION ALL SELECT area, model, 'measures', table_name, measure_name, dax, NULL, NULL FROM dict_measures
    UNION ALL SELECT area, model, 'relationships', from_table, from_column, NULL, to_table, to_column
    FROM dict_relationships
)
