SELECT DISTINCT links.area, from_entity AS child, to_entity AS parent
FROM build_entity_links AS links
SEMI JOIN build_entities AS children ON children.area = links.area AND children.entity = from_entity
SEMI JOIN build_entities AS parents ON parents.area = links.area AND parents.entity = to_entity
WHERE rel_class = 'negocio' AND from_entity != to_entity
