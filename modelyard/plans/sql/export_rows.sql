SELECT DISTINCT
    *,
    coalesce(nullif(array_to_string(regexp_extract_all(lower(table_name), '[a-z0-9]+'), '_'), ''), table_name) AS entity
FROM table_exports
