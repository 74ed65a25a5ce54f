SELECT
    flat.* EXCLUDE (tidy),
    nullif(array_to_string(regexp_extract_all(lower(table_name), '[a-z0-9]+'), '_'), '') AS table_canon,
    nullif(array_to_string(regexp_extract_all(lower(item_name), '[a-z0-9]+'), '_'), '') AS item_canon,
    CASE relation
        WHEN 'tables' THEN upper(tidy)
        WHEN 'columns' THEN coalesce(mapped_type, lower(tidy))
        WHEN 'relationships'
            THEN if(contains(concat(table_name, '/', to_table), 'LocalDateTable'), 'tecnica', 'negocio')
    END AS detail_canon,
    nullif(array_to_string(regexp_extract_all(lower(to_table), '[a-z0-9]+'), '_'), '') AS to_table_canon,
    nullif(array_to_string(regexp_extract_all(lower(to_column), '[a-z0-9]+'), '_'), '') AS to_column_canon
FROM (
    SELECT *, nullif(trim(regexp_replace(detail, '[\t-\r\x1c-\x1f\x85\pZ]+', ' ', 'g')), '') AS tidy
    FROM dictionary_rows
) AS flat
LEFT JOIN type_mapping ON label = lower(tidy)
