SELECT row_id, attribute, arg_min_null(raw_value, cell_no) AS raw_value FROM export_cells GROUP BY ALL
