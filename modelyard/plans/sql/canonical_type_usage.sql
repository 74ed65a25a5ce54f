SELECT area, source_type, type_canon, is_mapped, count(*) AS n_rows, count(DISTINCT model) AS n_models
FROM attribute_rows
GROUP BY ALL
