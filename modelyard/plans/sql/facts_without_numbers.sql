SELECT area, model, table_name, count(DISTINCT column_name) AS n_columns
FROM build_entities LEFT JOIN dict_columns USING (area, model, table_name)
WHERE class_canon = 'HECHO'
GROUP BY area, model, table_name
HAVING count(*) FILTER (lower(source_type) IN ('int64', 'double', 'decimal')) = 0
