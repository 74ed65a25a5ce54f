SELECT DISTINCT
    *,
    coalesce(nullif(array_to_string(regexp_extract_all(lower(from_table), '[a-z0-9]+'), '_'), ''), from_table)
        AS from_entity,
    coalesce(nullif(array_to_string(regexp_extract_all(lower(from_column), '[a-z0-9]+'), '_'), ''), from_column)
        AS from_attribute,
    coalesce(nullif(array_to_string(regexp_extract_all(lower(to_table), '[a-z0-9]+'), '_'), ''), to_table) AS to_entity,
    coalesce(nullif(array_to_string(regexp_extract_all(lower(to_column), '[a-z0-9]+'), '_'), ''), to_column)
        AS to_attribute,
    if(contains(concat(from_table, '/', to_table), 'LocalDateTable'), 'tecnica', 'negocio') AS rel_class
FROM dict_relationships
