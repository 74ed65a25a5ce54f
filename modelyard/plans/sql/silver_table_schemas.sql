WITH pooled AS (
    SELECT
        area,
        entity,
        attribute,
        if(count(DISTINCT type_canon) = 1, min(type_canon), 'string') AS target_type,
        count(DISTINCT model) AS n_models
    FROM attribute_rows
    GROUP BY ALL
),
spread AS (SELECT area, entity, count(DISTINCT model) AS n_entity_models FROM attribute_rows GROUP BY ALL)
SELECT
    area,
    entity,
    attribute,
    (row_number() OVER (PARTITION BY area, entity ORDER BY attribute != pk_attribute, attribute))::INT AS position,
    target_type,
    n_models,
    n_models = n_entity_models AS in_all_models
FROM pooled JOIN spread USING (area, entity) JOIN infer_primary_keys USING (area, entity)
