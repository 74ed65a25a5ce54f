SELECT
    area, model, table_name, snapshot_at, pk_attribute,
    count(*) AS n_rows,
    count(*) FILTER (key_value IS NULL) AS n_null_keys,
    count(DISTINCT key_value) AS n_distinct_keys,
    count(DISTINCT key_value) FILTER (repeats > 1) AS n_duplicated_keys,
    count(DISTINCT key_value) = count(*) AS key_holds
FROM (
    SELECT *, count(*) OVER (PARTITION BY area, model, table_name, snapshot_at, key_value) AS repeats
    FROM keyed_export_rows
)
GROUP BY ALL
