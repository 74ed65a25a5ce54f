SELECT DISTINCT area, model, table_name, column_name, source_type, entity, attribute, type_canon, is_key_candidate
FROM attribute_rows
