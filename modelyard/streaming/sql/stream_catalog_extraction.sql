SELECT
    area,
    model,
    count(*) AS n_files,
    count(*) FILTER (content IS NULL) AS n_unreadable,
    bool_or(rel_path = 'Model/relationships.tmdl') AS has_relationships,
    n_tables,
    n_columns,
    n_measures,
    n_relationships
FROM model_files JOIN extracted_counts USING (area, model)
GROUP BY ALL
