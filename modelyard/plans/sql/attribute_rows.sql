SELECT
    area,
    model,
    table_name,
    column_name,
    source_type,
    coalesce(nullif(array_to_string(regexp_extract_all(lower(table_name), '[a-z0-9]+'), '_'), ''), table_name)
        AS entity,
    coalesce(nullif(array_to_string(regexp_extract_all(lower(column_name), '[a-z0-9]+'), '_'), ''), column_name)
        AS attribute,
    coalesce(mapped_type, label) AS type_canon,
    mapped_type IS NOT NULL AS is_mapped,
    list_has_any(['id', 'codigo', 'clave'], [split_part(attribute, '_', 1), split_part(attribute, '_', -1)])
        AS is_key_candidate,
    CASE WHEN attribute IN ('id_' || entity, entity || '_id') THEN 0 WHEN is_key_candidate THEN 1 ELSE 3 END
        AS priority,
    type_canon IN ('date', 'timestamp') OR regexp_matches(lower(attribute), 'fecha|date|periodo|mes|anio|year')
        AS is_temporal
FROM (
    SELECT *, lower(nullif(trim(regexp_replace(source_type, '[\t-\r\x1c-\x1f\x85\pZ]+', ' ', 'g')), '')) AS label
    FROM dict_columns
)
LEFT JOIN type_mapping USING (label)
