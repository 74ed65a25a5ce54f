SELECT DISTINCT
    links.area,
    from_entity AS entity,
    from_attribute AS fk_attribute,
    to_entity AS ref_entity,
    pk_attribute AS ref_pk,
    if(pk_attribute IS NULL, 'media', 'alta') AS fk_confidence
FROM build_entity_links AS links
LEFT JOIN infer_primary_keys AS parent ON parent.area = links.area AND parent.entity = to_entity
