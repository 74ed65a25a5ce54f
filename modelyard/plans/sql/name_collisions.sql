SELECT
    area,
    model,
    scope,
    table_name,
    coalesce(nullif(array_to_string(regexp_extract_all(lower(name), '[a-z0-9]+'), '_'), ''), name) AS canonical_name,
    count(*) AS n_names,
    string_agg(name, ' | ' ORDER BY name) AS raw_names
FROM (
    SELECT area, model, 'column' AS scope, table_name, column_name AS name FROM dict_columns
    UNION SELECT area, model, 'table', NULL, table_name FROM dict_tables
    UNION SELECT area, model, 'measure', NULL, measure_name FROM dict_measures
)
GROUP BY ALL
HAVING count(*) > 1
