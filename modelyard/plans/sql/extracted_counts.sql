SELECT
    area,
    model,
    count(*) FILTER (relation = 'tables') AS n_tables,
    count(*) FILTER (relation = 'columns') AS n_columns,
    count(*) FILTER (relation = 'measures') AS n_measures,
    count(*) FILTER (relation = 'relationships') AS n_relationships,
    count(*) FILTER (relation = 'tables' AND detail = 'HECHO') AS n_facts,
    count(*) FILTER (relation = 'relationships' AND NOT contains(concat(table_name, '/', to_table), 'LocalDateTable'))
        AS n_business_links,
    count(*) FILTER (relation = 'measures' AND detail IS NULL) AS n_blank_formulas
FROM (SELECT DISTINCT area, model FROM model_files) LEFT JOIN extracted_rows USING (area, model)
GROUP BY ALL
