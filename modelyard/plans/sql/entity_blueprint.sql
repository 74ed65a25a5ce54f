SELECT
    area, entity, entity_kind, n_models, pk_attribute, pk_type, pk_confidence, coalesce(n_keys, 0) AS n_foreign_keys,
    partition_strategy, partition_column, grain, history_strategy
FROM (SELECT area, entity, entity_kind, count(DISTINCT model) AS n_models FROM build_entities GROUP BY ALL)
JOIN (SELECT DISTINCT * FROM recommend_partitioning) USING (area, entity, entity_kind)
JOIN (SELECT DISTINCT * FROM recommend_history) USING (area, entity, entity_kind)
LEFT JOIN infer_primary_keys USING (area, entity)
LEFT JOIN (SELECT area, entity, count(*) AS n_keys FROM infer_foreign_keys GROUP BY ALL) USING (area, entity)
