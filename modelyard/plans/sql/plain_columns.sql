SELECT DISTINCT area, model, table_name, column_name, lower(coalesce(
    replace(nullif(regexp_extract(column_name, '^(''(?:[^'']|'''')*'')(?:[^'']|$)', 1), '')[2:-2], '''''', ''''),
    split_part(column_name, ' =', 1)
)) AS plain_name
FROM dict_columns
