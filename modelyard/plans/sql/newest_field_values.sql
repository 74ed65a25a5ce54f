SELECT area, model, table_name, row_id, n_rows, field_name, arg_min_null(raw_value, cell_no) AS raw_value
FROM (SELECT *, count(*) OVER (PARTITION BY area, model, table_name) AS n_rows FROM newest_export_rows)
JOIN export_cells USING (row_id)
GROUP BY ALL
