SELECT
    area,
    entity,
    attribute,
    count(*) AS n_cells,
    count(*) FILTER (raw_value IS NULL) AS n_nulls,
    count(*) FILTER (is_number) AS n_numbers,
    max(length(raw_value)) AS max_length,
    count(DISTINCT raw_value) AS n_distinct,
    list(try_cast(raw_value AS DOUBLE)) FILTER (is_number) AS numbers
FROM export_rows
JOIN (SELECT *, regexp_full_match(raw_value, '[+-]?[0-9]+(\.[0-9]+)?') AS is_number FROM export_cells) USING (row_id)
GROUP BY ALL
