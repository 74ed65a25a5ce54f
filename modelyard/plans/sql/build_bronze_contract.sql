SELECT DISTINCT
    area, model, table_name, column_name, type_canon, 'bronze_' || entity AS bronze_object,
    attribute AS bronze_field, true AS keep_raw
FROM attribute_rows
