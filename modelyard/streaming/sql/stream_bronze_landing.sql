SELECT
    area,
    model,
    table_name,
    snapshot_at,
    count(*) FILTER (outcome = 'landed') AS n_landed,
    count(*) FILTER (outcome = 'unknown_table') AS n_unknown_table,
    count(*) FILTER (outcome = 'malformed') AS n_malformed,
    count(*) FILTER (outcome = 'colliding') AS n_colliding
FROM screened_export_rows
GROUP BY ALL
