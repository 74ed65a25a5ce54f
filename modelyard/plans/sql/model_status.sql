WITH definitions AS (
    SELECT area, model, bool_or(rel_path = 'Model/relationships.tmdl') AS linked, bool_or(content IS NULL) AS damaged
    FROM model_files
    WHERE regexp_full_match(rel_path, 'Model/(relationships|tables/[^/]*)\.tmdl')
    GROUP BY ALL
),
reasons AS (
    SELECT area, model, CASE
        WHEN has_model IS NULL THEN 'not_unpacked'
        WHEN NOT has_model THEN 'no_model_folder'
        WHEN NOT has_tables THEN 'no_tables_folder'
        WHEN linked IS NOT TRUE THEN 'no_relationships'
        WHEN damaged THEN 'unreadable_file'
    END AS reason
    FROM list_sources LEFT JOIN model_folders USING (area, model) LEFT JOIN definitions USING (area, model)
)
SELECT area, model, reason IS NULL AS ok, reason FROM reasons
