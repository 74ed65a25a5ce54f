SELECT
    area,
    entity,
    count(*) AS n_rows,
    count(DISTINCT attribute) AS n_attributes,
    pk_attribute,
    pk_type,
    pk_confidence,
    min(attribute) FILTER (is_temporal) AS partition_column,
    CASE
        WHEN bool_or(regexp_matches(lower(attribute), 'vigencia|version|desde|hasta|inicio|fin'))
            THEN 'validity_columns'
        WHEN bool_or(regexp_matches(lower(attribute), 'actualizacion|actualizado|modificacion|estado|activo'))
            THEN 'audit_columns'
        ELSE 'no_signal'
    END AS history_signal
FROM attribute_rows JOIN infer_primary_keys USING (area, entity)
GROUP BY ALL
