SELECT
    links.area,
    from_entity AS fact_entity,
    to_entity AS dimension_entity,
    count(DISTINCT links.model) AS n_models,
    count(DISTINCT from_attribute) AS n_link_attributes,
    count(*) OVER (PARTITION BY links.area, to_entity) AS n_facts_sharing,
    count(*) OVER (PARTITION BY links.area, to_entity) >= 2 AS is_shared
FROM build_entity_links AS links
JOIN build_entities AS child ON child.area = links.area AND child.model = links.model AND child.entity = from_entity
JOIN build_entities AS parent ON parent.area = links.area AND parent.model = links.model AND parent.entity = to_entity
WHERE rel_class = 'negocio' AND from_entity != to_entity
    AND child.entity_kind = 'fact' AND parent.entity_kind = 'dimension'
GROUP BY links.area, from_entity, to_entity
