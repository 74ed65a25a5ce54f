WITH landed AS MATERIALIZED (
    SELECT export_rows.* EXCLUDE (entity) FROM export_rows
    WHERE row_id IN (SELECT row_id FROM screened_export_rows WHERE outcome = 'landed')
),
fates AS (
    WITH table_exports AS (SELECT * FROM landed)
    SELECT row_id, n_values, n_failed_casts, CASE
        WHEN planned IS NULL OR keyed IS NULL THEN 'unplanned'
        WHEN NOT keyed THEN 'keyless'
        WHEN counts IS NULL THEN 'duplicate'
        WHEN kept IS NULL THEN 'not_kept'
        ELSE 'loaded'
    END AS fate
    FROM {export_rows}
    LEFT JOIN (SELECT DISTINCT area, entity, true AS planned FROM recommend_history) USING (area, entity)
    LEFT JOIN (SELECT row_id, key_value IS NOT NULL AS keyed FROM {keyed_export_rows}) USING (row_id)
    LEFT JOIN (SELECT row_id, true AS counts FROM {counting_export_rows}) USING (row_id)
    LEFT JOIN (SELECT row_id, true AS kept FROM {load_entities_by_plan}) USING (row_id)
    LEFT JOIN (
        SELECT row_id, count(*) AS n_values, count(*) FILTER (cast_failed) AS n_failed_casts
        FROM {conform_entity_values}
        GROUP BY row_id
    ) USING (row_id)
)
SELECT
    area, model, table_name, snapshot_at,
    count(*) AS n_exported,
    count(*) FILTER (outcome != 'landed') AS n_quarantined,
    count(*) FILTER (fate = 'unplanned') AS n_unplanned,
    count(*) FILTER (fate = 'keyless') AS n_keyless,
    count(*) FILTER (fate = 'duplicate') AS n_duplicates,
    count(*) FILTER (fate = 'not_kept') AS n_not_kept,
    count(*) FILTER (fate = 'loaded') AS n_loaded,
    coalesce(sum(n_values) FILTER (fate = 'loaded'), 0)::BIGINT AS n_values,
    coalesce(sum(n_failed_casts) FILTER (fate = 'loaded'), 0)::BIGINT AS n_failed_casts
FROM screened_export_rows LEFT JOIN fates USING (row_id)
GROUP BY ALL
