SELECT DISTINCT
    area, model, table_name, 'bronze_' || entity AS bronze_object, 'snapshot' AS ingest_mode,
    model || '::' || table_name AS lineage_key
FROM build_entities
