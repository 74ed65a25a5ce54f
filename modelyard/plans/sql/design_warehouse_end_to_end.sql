WITH sound AS (SELECT area, model FROM model_status WHERE ok),
named AS (
    SELECT
        *,
        coalesce(nullif(array_to_string(regexp_extract_all(lower(table_name), '[a-z0-9]+'), '_'), ''), table_name)
            AS entity,
        coalesce(nullif(array_to_string(regexp_extract_all(lower(item_name), '[a-z0-9]+'), '_'), ''), item_name)
            AS attribute,
        coalesce(nullif(array_to_string(regexp_extract_all(lower(to_table), '[a-z0-9]+'), '_'), ''), to_table) AS parent
    FROM extracted_rows SEMI JOIN sound USING (area, model)
),
kinds AS (
    SELECT
        area,
        entity,
        CASE detail WHEN 'HECHO' THEN 'fact' WHEN 'DIMENSION' THEN 'dimension' ELSE 'referencia' END AS entity_kind,
        count(DISTINCT model) AS n_models
    FROM named
    WHERE relation = 'tables'
    GROUP BY ALL
),
children AS (
    SELECT area, entity, count(DISTINCT [attribute, parent]) AS n_keys
    FROM named
    WHERE relation = 'relationships'
    GROUP BY ALL
),
pooled AS (
    SELECT
        area,
        entity,
        first(attribute ORDER BY priority, attribute) AS pk_attribute,
        first(type_canon ORDER BY priority, attribute, model, type_canon NULLS LAST) AS pk_type,
        if(min(priority) < 3, 'alta', 'media') AS pk_confidence,
        min(attribute) FILTER (is_temporal) AS partition_column,
        lower(string_agg(attribute, '/')) AS all_names
    FROM extracted_attribute_rows SEMI JOIN sound USING (area, model)
    GROUP BY area, entity
)
SELECT
    area, entity, entity_kind, n_models, pk_attribute, pk_type, pk_confidence, coalesce(n_keys, 0) AS n_foreign_keys,
    CASE
        WHEN partition_column IS NULL THEN 'sin_particion'
        WHEN entity_kind = 'fact' THEN 'particion_tiempo'
        ELSE 'particion_tiempo_liviana'
    END AS partition_strategy,
    partition_column,
    CASE WHEN partition_column IS NOT NULL THEN if(entity_kind = 'fact', 'mensual', 'trimestral') END AS grain,
    CASE
        WHEN entity_kind = 'fact' THEN 'append_only'
        WHEN regexp_matches(all_names, 'vigencia|version|desde|hasta|inicio|fin') THEN 'scd2'
        WHEN regexp_matches(all_names, 'actualizacion|actualizado|modificacion|estado|activo') THEN 'scd1'
        ELSE 'sin_historizacion'
    END AS history_strategy
FROM kinds LEFT JOIN pooled USING (area, entity) LEFT JOIN children USING (area, entity)
