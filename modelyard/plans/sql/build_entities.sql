SELECT DISTINCT
    area,
    model,
    table_name,
    upper(nullif(trim(regexp_replace(table_class, '[\t-\r\x1c-\x1f\x85\pZ]+', ' ', 'g')), '')) AS class_canon,
    coalesce(nullif(array_to_string(regexp_extract_all(lower(table_name), '[a-z0-9]+'), '_'), ''), table_name)
        AS entity,
    CASE
        WHEN class_canon IS NULL THEN 'desconocida'
        WHEN contains(class_canon, 'HECHO') THEN 'fact'
        WHEN contains(class_canon, 'DIMENSION') THEN 'dimension'
        ELSE 'referencia'
    END AS entity_kind
FROM dict_tables
