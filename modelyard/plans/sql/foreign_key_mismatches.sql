WITH declared AS (
    SELECT area, from_entity, from_attribute, to_entity, to_attribute, count(DISTINCT model) AS n_models
    FROM build_entity_links
    WHERE rel_class = 'negocio' AND (from_entity || from_attribute || to_entity || to_attribute) IS NOT NULL
    GROUP BY ALL
)
SELECT
    declared.* EXCLUDE (n_models),
    parent.attribute AS ref_pk,
    child.target_type AS child_type,
    parent.target_type AS parent_type,
    to_attribute != ref_pk AS wrong_target,
    coalesce(child_type != parent_type, false) AS type_clash,
    declared.n_models
FROM declared
JOIN silver_table_schemas AS parent ON parent.area = declared.area AND parent.entity = to_entity AND parent.position = 1
LEFT JOIN silver_table_schemas AS child
    ON child.area = declared.area AND child.entity = from_entity AND child.attribute = from_attribute
WHERE wrong_target OR type_clash
