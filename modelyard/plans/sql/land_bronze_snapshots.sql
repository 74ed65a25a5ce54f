SELECT
    row_id, attribute AS bronze_field, area, 'bronze_' || entity AS bronze_object,
    model || '::' || table_name AS lineage_key, snapshot_at, raw_value
FROM screened_export_rows JOIN export_cells USING (row_id)
WHERE outcome = 'landed'
