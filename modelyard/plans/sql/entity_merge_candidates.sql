WITH spellings AS (
    SELECT DISTINCT
        area,
        entity,
        regexp_replace(lower(strip_accents(table_name)), '[^a-z0-9]', '', 'g') AS folded,
        count(DISTINCT model) OVER (PARTITION BY area, entity) AS n_models
    FROM build_entities
)
SELECT
    area, a.entity AS entity_a, b.entity AS entity_b, min(levenshtein(a.folded, b.folded))::INT AS distance,
    a.n_models AS n_models_a, b.n_models AS n_models_b
FROM spellings AS a JOIN spellings AS b USING (area)
WHERE a.entity < b.entity AND length(a.folded) >= 5 AND length(b.folded) >= 5
GROUP BY ALL
HAVING distance <= 1
