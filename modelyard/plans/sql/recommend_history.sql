WITH pooled AS (
    SELECT area, entity, list(attribute ORDER BY attribute) AS names, lower(string_agg(attribute, '/')) AS all_names
    FROM build_attributes
    GROUP BY ALL
),
decided AS (
    SELECT *, CASE
        WHEN entity_kind = 'fact' THEN ['append_only', 'fact']
        WHEN regexp_matches(all_names, 'vigencia|version|desde|hasta|inicio|fin') THEN ['scd2', 'validity_columns']
        WHEN regexp_matches(all_names, 'actualizacion|actualizado|modificacion|estado|activo')
            THEN ['scd1', 'audit_columns']
        ELSE ['sin_historizacion', 'no_signal']
    END AS decision
    FROM build_entities LEFT JOIN pooled USING (area, entity)
)
SELECT
    area,
    entity,
    entity_kind,
    decision[1] AS history_strategy,
    decision[2] AS reason,
    array_to_string(names[:10], ', ') AS sample_attributes
FROM decided
