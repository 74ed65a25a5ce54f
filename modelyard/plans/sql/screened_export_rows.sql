SELECT row_id, area, model, table_name, snapshot_at, entity, CASE
    WHEN listed IS NULL THEN 'unknown_table'
    WHEN n_named IS NULL OR n_named < len(cells) THEN 'malformed'
    WHEN n_fields < n_named THEN 'colliding'
    ELSE 'landed'
END AS outcome
FROM export_rows
LEFT JOIN (SELECT DISTINCT area, model, table_name, true AS listed FROM dict_tables) USING (area, model, table_name)
LEFT JOIN (SELECT row_id, count(*) AS n_named, count(DISTINCT attribute) AS n_fields FROM export_cells GROUP BY ALL)
    USING (row_id)
