SELECT area, model, file_name, table_name, table_class FROM table_files WHERE NOT technical
