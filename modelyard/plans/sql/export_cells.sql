SELECT
    *,
    coalesce(nullif(array_to_string(regexp_extract_all(lower(field_name), '[a-z0-9]+'), '_'), ''), field_name)
        AS attribute
FROM (SELECT row_id, unnest(cells, recursive := true), generate_subscripts(cells, 1) AS cell_no FROM export_rows)
WHERE field_name IS NOT NULL
