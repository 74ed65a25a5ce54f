SELECT
    area,
    count(*) AS n_rows,
    count(DISTINCT entity) AS n_entities,
    count(DISTINCT attribute) AS n_attribute_names,
    count(DISTINCT (entity, attribute)) AS n_attributes
FROM attribute_rows
GROUP BY ROLLUP (area)
