WITH members AS (
    SELECT *, count(*) OVER (PARTITION BY area, model) AS size
    FROM (SELECT DISTINCT area, model, entity, attribute FROM attribute_rows)
)
SELECT
    a.area AS area_a, a.model AS model_a, b.area AS area_b, b.model AS model_b, count(*) AS n_shared,
    a.size + b.size - count(*) AS n_either
FROM members AS a JOIN members AS b USING (entity, attribute)
GROUP BY a.area, a.model, b.area, b.model, a.size, b.size
