WITH pooled AS (
    SELECT area, entity, count(*) AS n_attributes, min(attribute) FILTER (is_temporal) AS partition_column
    FROM attribute_rows
    GROUP BY ALL
)
SELECT
    area,
    entity,
    entity_kind,
    CASE
        WHEN partition_column IS NULL THEN 'sin_particion'
        WHEN entity_kind = 'fact' THEN 'particion_tiempo'
        ELSE 'particion_tiempo_liviana'
    END AS partition_strategy,
    partition_column,
    CASE WHEN partition_column IS NOT NULL THEN if(entity_kind = 'fact', 'mensual', 'trimestral') END AS grain,
    CASE
        WHEN n_attributes IS NULL THEN 'no_attributes'
        WHEN partition_column IS NULL THEN 'no_temporal_column'
        WHEN entity_kind = 'fact' THEN 'temporal_fact'
        ELSE 'temporal_non_fact'
    END AS reason
FROM build_entities LEFT JOIN pooled USING (area, entity)
