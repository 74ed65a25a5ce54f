WITH before AS (
    SELECT area, model, entity, attribute, true AS in_old,
        string_agg(DISTINCT type_canon, '|' ORDER BY type_canon) AS old_types
    FROM attribute_rows SEMI JOIN extract_columns USING (area, model)
    GROUP BY ALL
),
after AS (
    SELECT area, model, entity, attribute, true AS in_new,
        string_agg(DISTINCT type_canon, '|' ORDER BY type_canon) AS new_types
    FROM extracted_attribute_rows SEMI JOIN dict_columns USING (area, model)
    GROUP BY ALL
),
drifted AS (
    SELECT area, model, entity, attribute, CASE
        WHEN in_old IS NULL THEN 'added'
        WHEN in_new IS NULL THEN 'removed'
        WHEN old_types != new_types THEN 'retyped'
    END AS drift, old_types, new_types
    FROM before FULL JOIN after USING (area, model, entity, attribute)
)
SELECT *, (
    SELECT count(*) FROM build_entity_links AS links
    WHERE links.area = drifted.area AND links.model = drifted.model AND (
        (from_entity = entity AND from_attribute = attribute) OR (to_entity = entity AND to_attribute = attribute)
    )
) AS n_links
FROM drifted
WHERE drift IS NOT NULL
