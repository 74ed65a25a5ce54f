SELECT area, metric, count(*) FILTER (counted = metric) AS metric_value
FROM (
    SELECT area, unnest(['entidades', 'entidades_' || entity_kind]) AS counted FROM build_entities
    UNION ALL SELECT area, 'atributos' FROM build_attributes
    UNION ALL SELECT area, 'relaciones' FROM build_entity_links
), unnest(['entidades', 'atributos', 'relaciones', 'entidades_fact', 'entidades_dimension']) AS metrics (metric)
GROUP BY ALL
