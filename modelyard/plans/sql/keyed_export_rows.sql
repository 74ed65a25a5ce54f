SELECT exported.* EXCLUDE (cells), pk_attribute, raw_value AS key_value
FROM export_rows AS exported
JOIN infer_primary_keys USING (area, entity)
LEFT JOIN attribute_values AS cell ON cell.row_id = exported.row_id AND cell.attribute = pk_attribute
