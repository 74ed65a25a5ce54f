WITH states AS (
    SELECT
        area,
        model,
        coalesce(version_mtime_ns, folder_mtime_ns) >= source.mtime_ns AS unpacked_since,
        CASE
            WHEN has_model IS NULL THEN 'new'
            WHEN NOT (has_model AND has_tables) THEN 'incomplete'
            WHEN signed.file_name = source.file_name AND signed.size_bytes = source.size_bytes
                AND signed.mtime_ns = source.mtime_ns AND lower(signed.file_path) = lower(source.file_path)
                THEN 'current'
            WHEN signature_state = 'valid' THEN 'changed'
            WHEN unpacked_since THEN 'adopted'
            ELSE 'stale'
        END AS state
    FROM list_sources AS source
    LEFT JOIN model_folders USING (area, model)
    LEFT JOIN load_signatures AS signed USING (area, model)
)
SELECT
    area,
    model,
    state,
    state IN ('current', 'adopted') AS reusable,
    CASE
        WHEN state = 'current' THEN 'skip'
        WHEN state = 'adopted' OR (state = 'changed' AND unpacked_since) THEN 'extract'
        ELSE 'unpack'
    END AS action
FROM states
