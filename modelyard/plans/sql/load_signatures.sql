WITH records AS (
    SELECT *, CASE WHEN json_type(try_cast(signature_json AS JSON)) = 'OBJECT' THEN signature_json END AS record
    FROM model_folders
),
members AS (
    SELECT area, model, key, arg_max(type, id) AS type, arg_max_null(value, id) ->> '$' AS text
    FROM records, json_each(record)
    GROUP BY area, model, key
)
SELECT
    area,
    model,
    CASE WHEN signature_json IS NULL THEN 'absent' WHEN record IS NULL THEN 'corrupt' ELSE 'valid' END
        AS signature_state,
    max(text) FILTER (key = 'pbix_name' AND type = 'VARCHAR') AS file_name,
    max(text) FILTER (key = 'pbix_path' AND type = 'VARCHAR') AS file_path,
    max(try_cast(text AS BIGINT)) FILTER (key = 'pbix_size' AND type LIKE '%BIGINT') AS size_bytes,
    max(try_cast(text AS BIGINT)) FILTER (key = 'pbix_mtime_ns' AND type LIKE '%BIGINT') AS mtime_ns,
    max(try_strptime(text, '%Y-%m-%dT%H:%M:%S')) FILTER (key = 'extracted_at' AND length(text) = 19) AS extracted_at
FROM records LEFT JOIN members USING (area, model)
GROUP BY ALL
