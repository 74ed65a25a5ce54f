SELECT
    area, entity, attribute, type_canon, count(DISTINCT model) AS n_models, min(model) AS first_model,
    row_number() OVER (PARTITION BY area, entity, attribute ORDER BY n_models DESC, type_canon) = 1 AS is_majority
FROM attribute_rows
WHERE type_canon IS NOT NULL
GROUP BY area, entity, attribute, type_canon
QUALIFY count(*) OVER (PARTITION BY area, entity, attribute) > 1
