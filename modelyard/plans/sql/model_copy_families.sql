WITH RECURSIVE copies AS (
    SELECT area_a AS area, model_a AS other, model_b AS next_model, n_either
    FROM model_overlaps
    WHERE area_a = area_b AND 5 * n_shared >= 4 * n_either
),
sizes AS (SELECT area, other, n_either AS size FROM copies WHERE other = next_model),
related AS (
    SELECT area, other AS model, other FROM sizes
    UNION
    SELECT area, model, next_model FROM related JOIN copies USING (area, other)
)
SELECT
    area,
    model,
    max(size) FILTER (other = model) AS n_attributes,
    first(other ORDER BY size DESC, other) AS keep_model,
    count(*) AS family_size
FROM related JOIN sizes USING (area, other)
GROUP BY area, model
