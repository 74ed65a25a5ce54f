SELECT DISTINCT ON (area, entity)
    area, entity, attribute AS pk_attribute, type_canon AS pk_type, if(priority < 3, 'alta', 'media') AS pk_confidence
FROM attribute_rows
ORDER BY priority, attribute, model, type_canon NULLS LAST
